"""Example configuration for the survey programme the jobs were written for.

Everything here is plain data handed to the operators as arguments: scales, dataset
groups, rename rules, id ceilings, routing maps and text patterns.  Users with another
programme pass their own values.
"""

from __future__ import annotations

from dataclasses import dataclass

# Whitespace that text normalisation trims: space, tab, carriage return, line feed.
TRIM_CHARS = " \t\r\n"

# Reason codes for missing values in the merged table.
BY_DESIGN = 990  # the dataset never asked the question
TECHNICAL_ERROR = 991  # the answer was lost to a known fault
NO_ANSWER = 999  # asked but not answered
MISSING_CODES = (BY_DESIGN, TECHNICAL_ERROR, NO_ANSWER)
MISSING_LABELS = {BY_DESIGN: "by_design", TECHNICAL_ERROR: "technical_error", NO_ANSWER: "missing"}


@dataclass(frozen=True)
class Scale:
    """A Likert scale: its name, a regex over canonical item names whose first group
    is the item number, and the highest item number if the scale is fixed to one."""

    name: str
    pattern: str
    max_item: int = 99


# Scales screened for careless responding, matched on canonical item names.
FTOS = Scale("FTOS", r"^FTOS_(?:v1|v2|pilot)_([0-9]+)$", 18)
LPS = Scale("LPS", r"^LPS_(?:v1|v2|pilot)_([0-9]+)$")
MLQ = Scale("MLQ", r"^MLQ_([0-9]+)$")

# Registered item names kept in the merged table (anchored, case-sensitive).
REGISTERED_ITEM_PATTERN = (
    r"^(FTOS_(v1|v2|pilot)_[1-9][0-9]*|LPS_(v1|v2|pilot)_[1-9][0-9]*"
    r"|(MLQ|AS|CAAS|BRS|GRIT|IPIP|IT|DMF|ES|DASS)_[1-9][0-9]*"
    r"|Psy_DGI[1-9][0-9]*|Psy_LOT[1-9][0-9]*)$"
)

# Highest allowed answer by raw item prefix; anything else tops out at 7.
ANSWER_TOP_BY_PREFIX = (
    ("DASS21", 4),
    ("CAAS", 5),
    ("LS_BRS", 5),
    ("GRIT", 5),
    ("IPIP", 5),
    ("IT_", 5),
    ("DMF", 5),
    ("ESS", 5),
    ("LoTeDGI", 5),
)
DEFAULT_ANSWER_TOP = 7
# The same for items under their merged names.
MERGED_ANSWER_TOP_BY_PREFIX = (
    ("DASS", 4),
    ("CAAS", 5),
    ("BRS", 5),
    ("GRIT", 5),
    ("IPIP", 5),
    ("IT_", 5),
    ("DMF", 5),
    ("ES_", 5),
    ("Psy_", 5),
)
# Exports whose value labels were read with the wrong character set.
GARBLED_LABEL_EXPORTS = ("IL_AR_AUTO",)
# Exports whose FTOS block is answered on a five-point scale.
FIVE_POINT_FTOS_EXPORTS = ("BR_PILOT",)

# Attention-control items, checked in this order.
CONTROL_ITEMS = ("FTOS_x", "FTOS_X")
ALL_CONTROL_ITEMS = ("FTOS_x", "FTOS_X", "LPS_x", "LPS_X")

# Minimum plausible completion time in seconds and the exports it is checked in.
SPEEDING_SECONDS = 600
SPEEDING_EXPORTS = ("US_871402", "US_305117")

# Id ceilings (exclusive) for the second multi-country export, by start language.
GLOBAL_EXPORT = "GLOBAL_562094"
GLOBAL_ID_CEILINGS = {"es-MX": 6852, "id": 6676, "tr": 6321}

# Start language to country for the second multi-country export; others upper-case.
LANGUAGE_COUNTRY = {
    "es-MX": "MX",
    "pt-BR": "BRPT",
    "zh-Hans": "CN",
    "zh-Hant-HK": "CN",
    "ar": "IL_AR",
    "AR": "IL_AR",
    "ms": "MY",
}
# Languages the second multi-country export routes by evidence instead of language.
EVIDENCE_LANGUAGES = ("en", "hi")

# The first multi-country export and its Chinese-cohort signals.
INTL_EXPORT = "INTL_410532"
CN_LANGUAGES = ("zh-Hans", "zh-Hant-HK")
CN_NATIONALITY_CODES = (35, 79, 106, 162)
CN_NICK_PREFIX = "kc"
# Raw items only the Chinese cohort was shown.
CN_ONLY_ITEMS = tuple(f"CAAS_SQ{n:03d}" for n in range(7, 25)) + tuple(f"LS_BRS{n}" for n in range(1, 7))
# Items the Chinese cohort's questionnaire version never showed.
CN_FORBIDDEN_ITEMS = tuple(f"GRIT_{n}" for n in range(1, 11))
# Language routes of the first multi-country export; EN has no output dataset.
INTL_LANGUAGE_ROUTES = (("SI", "sl"), ("IT", "it"), ("ES", "es"), ("EN", "en"))
RESIDUAL_COHORT = "BRPT"

# Offset under which the list of known duplicates stores raw ids.
LISTED_ID_OFFSET = 22_200_000

# Exports whose names mark the technical-error fault, the item and the id ceiling.
TECHNICAL_ERROR_PREFIX = "NL"
TECHNICAL_ERROR_ITEM = "LPS_v2_6"
TECHNICAL_ERROR_MAX_ID = 97

# Home-country patterns for citizenship by decoded nationality, by country token.
CITIZEN_COUNTRY_PATTERNS = {
    "US": "united states|usa|estados unidos",
    "BR": "bra[sz]il",
}
# Words for "yes" that start a citizenship answer (English, Portuguese, Spanish and
# Italian, Slavic in Latin and Cyrillic script, Albanian/Estonian, Germanic). There is
# no end anchor, so any answer starting with one of them counts.
CITIZEN_YES_PATTERN = r"^(yes|sim|si|da|да|ta|ja)"

# Stages whose gender question used the first wording.
EARLY_STAGES = ("pilot", "first")

# Labels for education levels attached to the merged table.
EDUCATION_LABELS = {float(i): f"Level {i}" for i in range(1, 8)}

# Translation dictionary domains used for each decoded column.
TRANSLATION_DOMAINS = {"gender": "gender", "origin": "country"}

# Letter-coded pilot export whose answers are ranked into numbers.
LETTER_CODED_EXPORT = "BR_PILOT"

# Export whose item numbering skips one item, and where the gap is.
GAPPED_EXPORT = "NL_AUTO"
GAPPED_PREFIX = "LPS_"
GAP_AT = 5

# Exports linked to an external roster by a self-generated code.
ROSTER_EXPORTS = ("US_871402", "US_305117")

# Batches of one survey delivered as separate exports.
BATCH_EXPORTS = ("MZ_AUTO_A", "MZ_AUTO_B", "MZ_AUTO_C")
BATCH_PREFIX = "MZ_"

# Export whose ticked boxes fold into one flag.
CHECKBOX_EXPORT = "ZA_AUTO"

# Number of personal goals asked for.
MAX_GOALS = 15

# First number given to typed-in paper respondents, by export; others start at 1.
SEQUENTIAL_ID_START = {"RS_AUTO": 101}

# Example allow-list for keeping respondents by normalised raw id.
EXAMPLE_ALLOWED_IDS = ("1", "2", "3", "5", "8", "13", "21", "34", "55", "89", "144", "233", "377", "610", "987")

# Dataset groups that rule gates may name instead of listing datasets.
DATASET_GROUPS = {
    "us": ("US_871402", "US_305117"),
    "paper": ("RU_AUTO_1", "RS_AUTO"),
    "pilot": ("BR_PILOT",),
    "multi_country": ("INTL_410532", "GLOBAL_562094"),
    "italy": ("IT_518863", "IT_AUTO"),
}

# Origins that mark an English-language respondent of the second multi-country export
# as not Indian, and the id range (exclusive) and single id of its Indian English batch.
NON_INDIAN_ORIGINS = ("canada", "Asian", "Indonesia", "Malaysia", "MALAYSIA")
INDIAN_EN_ID_RANGE = (1124, 6680)
INDIAN_EN_EXCLUDED_ID = 3729
INDIA_NATIONALITY_CODE = 1.0

# Survey number that names the cohorts split out of each multi-country export.
MULTI_COUNTRY_SURVEY = {"INTL_410532": "410532", "GLOBAL_562094": "562094"}

# Per-source renames that keep questions which are not comparable across sources apart:
# question-name rewrites (regular expression, replacement) by export, and respondent
# column renames by export.
SOURCE_ITEM_RENAMES = {
    "ZA_AUTO": ((r"^CAAS_([0-9]+)$", r"CAAS_S_$1"),),
}
SOURCE_COLUMN_RENAMES = {
    "NL_AUTO": {"education_code": "Education_NL"},
    "SK_AUTO": {"education_code": "Education_SK", "occupation_other": "Occupation_SK"},
    "RS_AUTO": {"education_code": "Education_RS"},
}

# Offset under which the pilot's second file stores raw ids.
PILOT_PROFILE_OFFSET = 11_100_000
