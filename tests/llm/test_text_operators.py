"""Document operators against brute force and on odd rows; all texts are made up."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from panelspark.llm.decontamination import find_benchmark_items
from panelspark.llm.near_copies import near_copy_classes, signatures
from panelspark.llm.packing import best_fit, pack_documents, plan_sequences, word_coder
from panelspark.llm.quality import assess_documents, estimate_labels
from panelspark.llm.repeated_lines import remove_repeated_lines
from panelspark.llm.repeated_passages import remove_repeated_passages
from panelspark.llm.shards import shard_documents


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def test_passages_match_brute_force(docs):
    shared, same = words(60, 1), ["again"] * 70
    texts = {
        1: words(30, 2) + shared + words(5, 3),
        2: shared[:55] + words(200, 4),
        3: words(10, 5) + shared[4:] + same,
        4: same + ["été"],
        5: shared[:49],
        6: [],
    }
    rows = [(i, " \t".join(t)) for i, t in texts.items()] + [(7, None), (None, " ".join(shared)), (2, " \t".join(texts[2]))]
    first = {}
    for i, t in sorted(texts.items()):
        for k in range(len(t) - 49):
            first.setdefault(tuple(t[k : k + 50]), i)
    got = remove_repeated_passages(docs(*rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        t = texts.get(row.doc_id, shared if row.doc_id is None else [])
        gone = {j for k in range(len(t) - 49) if row.doc_id and first[tuple(t[k : k + 50])] < row.doc_id for j in range(k, k + 50)}
        assert (row.n_words, row.n_removed) == (len(t), len(gone))
        assert row.text == " ".join(w for k, w in enumerate(t) if k not in gone)


def test_lines_stay_in_the_first_document(docs):
    rows = [(3, "A line to repeat \nshort\nown line of three"), (1, "a LINE to repeat\nshort\n\n"), (2, "Été at the lake\n\ta line to repeat\na line to repeat"), (4, None), (5, ""), (None, "a line to repeat")]
    got = {r.doc_id: r for r in remove_repeated_lines(docs(*rows)).collect()}
    assert got[1].text == "a LINE to repeat\nshort\n\n" and got[1].n_lines == 4
    assert (got[2].text, got[2].n_dropped) == ("Été at the lake", 2)
    assert (got[3].text, got[3].n_dropped) == ("short\nown line of three", 1)
    assert got[4].text is None and got[5].text == "" and got[None].text == "a line to repeat"
    assert got[1].bucket == "x"


def test_lines_do_not_depend_on_batches(docs):
    rows = [(i, "\n".join(f"line number {random.Random(i).randint(0, 9) + k}" for k in range(4))) for i in range(40)]
    results = [sorted(map(tuple, remove_repeated_lines(docs(*rows), batches=b).select("doc_id", "text").collect())) for b in (1, 9)]
    assert results[0] == results[1]


def test_near_copies(docs):
    base = words(200, 1)
    near = base[:100] + ["other"] + base[101:]  # 5 of 196 shingles differ
    far = [w if k % 9 else "other" for k, w in enumerate(base)]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (4, " ".join(far)), (9, ", ".join(base).upper()), (7, "two words"), (8, "Two words!"), (1, None), (2, ""), (6, "...")]
    got = {r.doc_id: r.class_id for r in near_copy_classes(docs(*rows, (None, "x"))).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 7, 1: 1, 2: 2, 6: 6}


def edited(base, places):
    """``base`` with another word at each place; places five or more apart change five shingles each."""
    return [f"edit{k}" if k in places else w for k, w in enumerate(base)]


def brute_force_classes(texts, similarity=0.8):
    sets = {i: Counter(zip(*(t[k:] for k in range(5)), strict=False)) for i, t in texts.items()}
    least = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if least[a] != least[b] and (sets[a] & sets[b]).total() >= similarity * (sets[a] | sets[b]).total():
                low, high = sorted((least[a], least[b]))
                least = {i: low if c == high else c for i, c in least.items()}
    return least


def test_near_copies_of_a_family_match_brute_force(docs):
    draw, base = random.Random(3), words(200, 1)
    texts = {i: edited(base, draw.sample(range(5, 195, 6), draw.randint(1, 9))) for i in range(150)}
    got = {r.doc_id: r.class_id for r in near_copy_classes(docs(*((i, " ".join(t)) for i, t in texts.items()))).collect()}
    assert got == brute_force_classes(texts)


def test_near_copies_do_not_depend_on_blocks(docs, monkeypatch):
    monkeypatch.setattr("panelspark.llm.near_copies.BLOCK_TEXTS", 24)
    draw, base = random.Random(4), words(200, 2)
    texts = {i: edited(base, draw.sample(range(5, 195, 6), draw.randint(3, 9))) for i in range(60)}
    got = {r.doc_id: r.class_id for r in near_copy_classes(docs(*((i, " ".join(t)) for i, t in texts.items()))).collect()}
    assert got == brute_force_classes(texts)


def test_near_copies_meet_the_members_of_a_class_and_not_only_its_hub(docs):
    draw, hub = random.Random(5), words(200, 1)
    texts = {0: hub}
    for k in range(1, 81):  # the member is 0.90 similar to the hub, the outer text 0.82 to the member and 0.73 to the hub
        places = draw.sample(range(5, 195, 6), 6)
        texts |= {k: edited(hub, places[:2]), 100 + k: edited(hub, places)}
    got = {r.doc_id: r.class_id for r in near_copy_classes(docs(*((i, " ".join(t)) for i, t in texts.items()))).collect()}
    assert got == dict.fromkeys(texts, 0)


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    a, b = draw.integers(1, 6, 400), draw.integers(1, 6, 400)
    keys = np.tile(np.arange(1, 401, dtype=np.uint64) * np.uint64(7919), 2)
    share = []
    for salt in range(30):
        first = signatures(keys + np.uint64(salt << 40), np.repeat([0, 1], 400), np.concatenate([a, b]), 2)
        share.append((first[0] == first[1]).mean())
    assert np.mean(share) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_benchmark_items(spark, docs):
    item, long = words(30, 1), words(60, 2)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "only four words here"), (4, " ".join(long))], "item_id long, text string")
    edge = long[:-1] + ["changed"]
    rows = [(1, "intro words " + ", ".join(item).upper() + " end"), (2, " ".join(edge)), (3, " ".join(item[:15])), (4, None), (5, ""), (6, "only four words here"), (7, " ".join(words(300, 3)))]
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs(*rows), benchmark).collect()}
    assert set(got) == {(1, 1), (2, 4)}
    assert (got[1, 1].start, got[1, 1].similarity) == (2, 1.0) and 0.8 <= got[2, 4].similarity < 1


def test_benchmark_items_cut_at_the_front_of_a_document(spark, docs):
    item = words(50, 1)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = [(k, " ".join(item[k:] + words(40, 10 + k))) for k in range(1, 5)]
    got = {r.doc_id: r for r in find_benchmark_items(docs(*rows), benchmark).collect()}
    assert set(got) == {1, 2, 3, 4} and all(r.start == 0 and r.similarity >= 0.8 for r in got.values())


def test_edited_benchmark_items_are_all_found(spark, docs):
    items = {i: words(49, 100 + i) for i in range(200)}
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    rows = [(i, " ".join(words(9, 400 + i) + t[:-5] + words(20, 700 + i))) for i, t in items.items()]  # 40 of 50 shingles are common
    got = find_benchmark_items(docs(*rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in got) == [(i, i, 9) for i in items]


def test_stock_phrases_in_items_and_documents(spark, docs):
    """All items open with one phrase, which all documents hold several times; equal to brute force
    over all windows that have a shingle of the item in its place."""
    phrase, draw = words(20, 1), random.Random(9)
    items = {i: phrase + words(draw.randint(0, 50), 500 + i) for i in range(40)}
    texts = {}
    for i in range(40):
        item = list(items[i])
        for _ in range(draw.randint(0, 4)):  # edited words
            item[draw.randrange(len(item))] = "edited"
        texts[i] = phrase + words(draw.randint(0, 9), 900 + i) + phrase + item + phrase

    def shingles(part):
        return Counter(tuple(part[k : k + 5]) for k in range(len(part) - 4))

    expected = set()
    for d, text in texts.items():
        for i, item in items.items():
            own = shingles(item)
            places = [(tuple(item[k : k + 5]), k) for k in range(len(item) - 4)]
            at = {tuple(text[k : k + 5]): [] for k in range(len(text) - 4)}
            for k in range(len(text) - 4):
                at[tuple(text[k : k + 5])].append(k)
            for k in {max(0, a - b) for shingle, b in places for a in at.get(shingle, [])}:
                window = shingles(text[k : k + len(item)])
                if (own & window).total() >= 0.8 * (own | window).total():
                    expected.add((d, i))
                    break
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    got = find_benchmark_items(docs(*[(d, " ".join(t)) for d, t in texts.items()]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(expected) > 20


def test_word_codes_equal_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    texts = ["Don't stop, they're here!", "Été ΣΑΣ İi x² é", "a<|endoftext|>b 12ab_c ...'s", "日本語 한글 x"]
    whole, code = Tokenizer.from_file(tokenizer), word_coder(tokenizer)
    for text in texts:
        parts = text.split(" ")
        known = code(parts)
        assert np.frombuffer(b"".join(known[p] for p in parts), np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(docs, tokenizer):
    from tokenizers import Tokenizer

    texts = {i: " ".join(words(random.Random(i).randint(0, 60), i)) for i in range(60)} | {99: None, 100: " ".join(words(900, 7))}
    got = pack_documents(docs(*texts.items()), tokenizer, capacity=128).collect()
    whole, ends = Tokenizer.from_file(tokenizer), Counter()
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        part = ids[row.start : row.start + row.length]
        assert row.start == 128 * row.piece and row.length == min(128, len(ids) - row.start)
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    total = sum(ends.values())
    assert max(ends.values()) <= 128 and len(ends) <= -(-total // 128) * 1.05 + 1


@pytest.mark.parametrize("times", [1, 1000])
def test_plans_hold_every_piece(times):
    lengths = np.array([3, 10, 33, 50, 64, 97])
    counts = np.array([40, 9, 7, 5, 8, 3]) * times
    held = Counter()
    for n, filling in plan_sequences(lengths, counts, 100):
        assert sum(size * k for size, k in filling.items()) <= 100
        held.update({size: n * k for size, k in filling.items()})
    assert held == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert best_fit(lengths[:0], counts[:0], 100, []) == []


def test_shards_are_even_and_keep_copies_together(docs):
    rows = [(i, f"text {i // 4 if i < 80 else i}") for i in range(203)] + [(None, None), (None, None)]
    got = shard_documents(docs(*rows), shards=4).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [51, 51, 51, 52]
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sum(len({r.shard for r in got if r.doc_id in range(4 * k, 4 * k + 4)}) for k in range(20)) <= 22


def test_large_groups_of_copies_stay_whole_where_a_shard_has_room(docs):
    sizes = {"a": 200, "b": 100, "c": 90, "d": 60}  # a shard takes 125 rows
    texts = [t for t, n in sizes.items() for _ in range(n)]
    got = shard_documents(docs(*enumerate(texts + [f"text {i}" for i in range(550)]))).collect()
    assert set(Counter(r.shard for r in got).values()) == {125}
    spread = {t: len({r.shard for r in got if r.text_crc32 == zlib.crc32(t.encode())}) for t in sizes}
    assert spread["b"] == spread["c"] == spread["d"] == 1 and spread["a"] <= 3


def test_labellers_are_weighed():
    votes = np.array([[1, 1, -1], [0, 0, -1], [1, 0, -1], [0, 0, 1]])
    bad = estimate_labels(votes, np.array([50, 900, 5, 2]))
    assert bad[0] > 0.9 and bad[1] < 0.1 and bad[3] > 0.9


def test_quality(spark, docs):
    good = [(i, " ".join(words(80, i)).capitalize() + ".") for i in range(120)]
    junk = [(200 + i, " ".join(w + "###" for w in words(80, 200 + i))) for i in range(30)]
    toxic = [(300 + i, " ".join(words(60, 300 + i) + ["idiot", "worthless", "trash"])) for i in range(30)]
    labels = spark.createDataFrame([(0, 1, 0), (200, 0, 0), (300, 1, 1), (None, 0, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in assess_documents(docs(*good, *junk, *toxic, (400, None), (401, "")), labels).collect()}
    assert len(got) == 182 and got[0].bucket == "x"
    assert np.mean([got[i].keep for i, _ in good]) > 0.97
    assert not any(got[i].keep for i, _ in junk + toxic)


def test_empty_tables(spark, docs, tokenizer):
    none = docs((1, "x")).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for out in (
        remove_repeated_passages(none),
        remove_repeated_lines(none),
        near_copy_classes(none),
        find_benchmark_items(none, benchmark),
        find_benchmark_items(docs((1, "a b c d e f")), benchmark),
        pack_documents(none, tokenizer),
        shard_documents(none),
        assess_documents(none, labels),
    ):
        assert out.count() == 0
