"""Submissions linked to people; all keys are made up."""

import random

from panelspark.plans.people import find_people, link_people

SCHEMA = "late boolean, sub_id long, keys array<string>"


def test_people_equal_brute_force(spark):
    draw = random.Random(6)
    rows = [(draw.random() < 0.3, i, draw.sample([f"k{k}" for k in range(90)], draw.choice([0, 1, 1, 2]))) for i in range(150)]
    rows += [(False, 1000 + i, [f"chain{i}", f"chain{i + 1}"]) for i in range(40)] + [(True, 2000 + i, ["common"]) for i in range(50)]
    person = {r[:2]: r[:2] for r in rows}
    changed = True
    while changed:
        changed = False
        for key in {k for r in rows for k in r[2]}:
            own = [r[:2] for r in rows if key in r[2]]
            first = min(person[me] for me in own)
            for me in own:
                changed |= person[me] != first
                person[me] = first
    sizes = {p: sum(q == p for q in person.values()) for p in person.values()}
    got = {(r.late, r.sub_id): ((r.first_late, r.first_sub_id), r.n_submissions) for r in find_people(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert got == {me: (p, sizes[p]) for me, p in person.items()}
    assert find_people(spark.createDataFrame([], SCHEMA)).count() == 0


def test_submissions_of_a_person_agree(spark, data_dir):
    found = link_people(spark, f"{data_dir}/sf0.001").toPandas()
    assert not found.duplicated(["late", "sub_id"]).any() and found.n_submissions.max() > 1
    people = found.groupby(["first_late", "first_sub_id"])
    assert (people.size() == people.n_submissions.first()).all()
    assert ((found.first_late < found.late) | (found.first_late == found.late) & (found.first_sub_id <= found.sub_id)).all()
