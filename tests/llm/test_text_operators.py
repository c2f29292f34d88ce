"""The text operators on small tables made up here, each with null, empty and repeated rows."""

import collections
import gzip
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dugout.llm import decontamination, exact_dedup, line_dedup, linear, near_dedup, segmentation, token_counts, toxicity, url_filters, warc
from dugout.llm.words import find_words, ngrams, text_chunks

WORDS = [f"w{i}" for i in range(4000)]


def table(spark, rows, id_col="doc_id"):
    """Documents with a column that clashes with the operators' own names."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], f"{id_col} long, text string, kept string")


def passage(seed, n):
    return np.random.default_rng(seed).choice(WORDS, n).tolist()


def test_equal_words_have_equal_hashes_anywhere():
    texts = next(text_chunks(pa.array(["One two, one", None, "", "ONE"])))
    words = find_words(texts)
    assert words.bounds.tolist() == [0, 3, 3, 3, 4]
    assert words.hashes[0] == words.hashes[2] == words.hashes[3] != words.hashes[1]
    assert ngrams(words, 2)[1].tolist() == [True, True, False]


def test_exact_groups_match_a_dictionary(spark):
    long = "Ab" * 5000
    rows = [(1, "Abc"), (2, "aBC"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, long), (8, long.lower()), (9, long[:-1] + "c"), (None, "abc")]
    got = {r.id: r for r in exact_dedup.duplicate_groups(table(spark, rows)).collect()}
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    for i, t in rows:
        own = groups[lower(t)]
        keep = max(x for x in own if x is not None)
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(own), i == keep)
        assert got[i].text_sha256 == hashlib.sha256(lower(t).encode()).hexdigest()
    assert exact_dedup.without_duplicates(table(spark, rows)).count() == len(groups)
    assert exact_dedup.duplicate_groups(table(spark, [])).count() == 0


def test_longest_url_rule_wins(spark):
    rules = url_filters.rule_table(spark, [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")])
    urls = ["http://Example.com/en/1?q", "https://www.example.com/en/", "http://a.com/x#y", "http://notexample.org/", "none", None, "http://com", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("a.com", "/x", "com/", "allow"), 3: ("notexample.org", "/", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("com", "", None, "allow"), 7: ("", "", None, "allow"),
    }


def expected_lines(rows, least):
    """Brute force: a line goes if it is in any run of `least` words or more that stands earlier too."""
    first, gone = {}, set()
    for i, text in sorted(rows):
        lines = [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        for start in range(len(lines)):
            words = 0
            for end in range(start, len(lines)):
                words += len(lines[end][1].split(" "))
                if words >= least:
                    key = tuple(line for _, line in lines[start : end + 1])
                    if key in first:
                        gone |= {(i, n) for n in range(lines[start][0], lines[end][0] + 1)}
                    first.setdefault(key, i)
    return {i: "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in gone) for i, t in rows}


def test_repeated_line_runs_match_brute_force(spark):
    random = np.random.default_rng(3)
    shared = [" ".join(passage(n, int(random.integers(1, 9)))) for n in range(12)]
    rows = [(i, "\n".join(random.choice([*shared[:3], "", *shared], 14))) for i in range(25)]
    rows += [(30, "\n".join(shared)), (31, "x\n" + "\n".join(shared) + "\ny"), (32, "")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, rows), min_words=12).collect()}
    assert got == expected_lines(rows, 12)
    assert line_dedup.remove_repeated_lines(table(spark, [(1, None), (1, None)])).count() == 2


def test_short_last_lines_of_a_repeated_run_are_removed(spark):
    run = "\n".join(" ".join(passage(n, n)) for n in (30, 31, 10))
    rows = [(1, f"{run}\nfirst end"), (2, f"start\n{run}\nsecond end")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "start\nsecond end"}


def test_near_copies_form_classes_and_others_stay_alone(spark):
    rows, size = [], 12
    for group in range(size):
        words = passage(group, 200)
        rows.append((group * 10, " ".join(words)))
        for copy in range(1, 4):
            edited = list(words)
            for at in np.random.default_rng(group * 10 + copy).integers(0, 200, 3):
                edited[at] = "edited"
            rows.append((group * 10 + copy, " ".join(edited).upper()))
    common = passage(99, 60)  # a passage that many otherwise different texts share
    rows += [(1000 + i, " ".join(common + passage(500 + i, 150))) for i in range(30)]
    rows += [(2000, None), (2001, ""), (2002, "two words"), (2003, "Two words!"), (None, "alone here")]
    got = {r.id: r for r in near_dedup.near_duplicates(table(spark, rows)).collect()}
    assert all(got[g * 10 + c].class_id == g * 10 for g in range(size) for c in range(4))
    assert all(got[1000 + i].class_size == 1 and got[1000 + i].kept for i in range(30))
    assert got[2001].class_id == 2000 and got[2003].class_id == 2002 and got[None].kept
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_alignment_equals_the_textbook_table(seed):
    random = np.random.default_rng(seed)
    a, b = (random.integers(0, 9, n).astype(np.uint32) for n in (40, 44))
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b, 1):
            new.append(max(row[j], new[-1], row[j - 1] + (x == y)))
        row = new
    assert near_dedup._aligned_short(a, b, 90) == near_dedup._aligned_long(a, b, 90) == row[-1]


def test_edited_benchmark_passages_are_found(spark):
    items = [(i, " ".join(passage(i, 30))) for i in range(5)] + [(5, "too short"), (6, None)]
    edited = items[1][1].split()
    edited[5], edited[17], edited[24] = "other", "words", "here"
    docs = [(1, " ".join(passage(50, 80) + items[0][1].split() + passage(51, 80))), (2, " ".join(passage(52, 20) + edited)), (3, " ".join(passage(53, 200))), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.id, r.item_id): r.score for r in decontamination.benchmark_matches(table(spark, docs), benchmark).collect()}
    assert set(got) == {(1, 0), (2, 1)} and got[1, 0] == 1.0 and got[2, 1] == pytest.approx(0.8)
    assert decontamination.without_benchmark_texts(table(spark, docs), benchmark).count() == 3


def test_heavily_edited_benchmark_passages_are_found_beside_exact_copies(spark):
    items = [(i, " ".join(passage(100 + i, 30))) for i in range(40)]
    docs = [(1000 + i, text) for i, text in items]
    for i, text in items:
        edited = text.split()
        for place in range(i % 4 + 3, 30, 5):  # every fifth word, so that most three-word runs are broken
            edited[place] = "edited"
        docs.append((i, " ".join(passage(200 + i, 50) + edited + passage(300 + i, 50))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.id, r.item_id) for r in decontamination.benchmark_matches(table(spark, docs), benchmark).collect()}
    assert got == {(i + copy, i) for i, _ in items for copy in (0, 1000)}
    alone = {(r.id, r.item_id) for r in decontamination.benchmark_matches(table(spark, docs[40:]), benchmark).collect()}
    assert alone == {(i, i) for i, _ in items}


def test_rows_are_dropped_by_id_and_text(spark):
    leak, *others = (" ".join(passage(700 + n, 60)) for n in range(6))
    toxic = "you total idiot and stupid moron"  # made up for this test
    clean = [(None, others[0]), (None, others[1]), (7, others[2])]
    unique = lambda docs: sorted((str(r.doc_id), r.text) for r in docs.collect())
    left = sorted((str(i), t) for i, t in clean)

    copies = [*clean, (None, others[3]), (7, others[3]), (8, others[3]), (8, others[3]), (8, others[3].upper())]
    for without in (exact_dedup.without_duplicates, near_dedup.without_near_duplicates):
        got = unique(without(table(spark, copies)))
        assert [row for row in got if row[1].lower() != others[3]] == left and len(got) == len(left) + 1
        assert {i for i, t in got if t.lower() == others[3]} <= {"7", "8"}

    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert unique(decontamination.without_benchmark_texts(table(spark, [*clean, (None, leak), (7, leak)]), benchmark)) == left

    labelled = [(100 + i, toxic if i % 2 else others[4]) for i in range(60)]
    labels = spark.createDataFrame([(i, int(t == toxic)) for i, t in labelled], "id long, label int")
    mild = [(i, f"{others[4]} {n}") for n, i in enumerate([None, None, 7])]
    got = unique(toxicity.without_toxic_texts(table(spark, [*mild, (None, toxic), (7, toxic), *labelled]), labels, 0.5))
    assert [row for row in got if row[1] != others[4]] == sorted((str(i), t) for i, t in mild)


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello  world\n\n x", None, "", "a<|endoftext|>b", "é‱ 12345 it's", " " * 50, "x" * 3000]
    library = Tokenizer.from_file(path)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = token_counts.token_counts(table(spark, list(enumerate(texts))), path).orderBy("id").collect()
    assert [r.n_tokens for r in got] == want
    encoding = token_counts.byte_level_encoding(path)
    long = " ".join(passage(1, 3000)) + "y" * 2000 + " \n  é" * 300 + "<|endoftext|>" * 20
    want = len(library.encode(long, add_special_tokens=False).ids)
    assert [token_counts.count_long_text(encoding, long, *sizes) for sizes in ((500, 20), (3000, 300))] == [want, want]


def test_sampled_segmentations_follow_their_chances():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n = 8000
    rows = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(range(n)), pa.array(["ab"] * n)], ["id", "key", "text"])
    found = [r for batch in segmentation.sample_batches(iter([rows]), path, 2, 0.2) for r in batch.to_pylist()]
    chance = {tuple(r["pieces"]): float(np.exp(r["log_chance"])) for r in found}
    assert all(r["decodes"] for r in found) and sum(chance.values()) == pytest.approx(1)
    for pieces, p in chance.items():
        drawn = sum(tuple(r["pieces"]) == pieces for r in found) / n
        assert drawn == pytest.approx(p + sum(q * p / (1 - q) for other, q in chance.items() if other != pieces), abs=0.03)


@pytest.mark.parametrize("sharpness", [1.0, 5.0, 60.0])
def test_a_short_text_has_all_its_segmentations(sharpness):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(range(50)), pa.array(["ab"] * 50)], ["id", "key", "text"])
    found = [r for batch in segmentation.sample_batches(iter([rows]), path, 8, sharpness) for r in batch.to_pylist()]
    assert all(r["decodes"] for r in found)
    assert collections.Counter(r["id"] for r in found) == dict.fromkeys(range(50), 4)
    assert len({(r["id"], tuple(r["pieces"])) for r in found}) == 200


@pytest.mark.parametrize("texts", [[None, ""], [], ["x" * 70000, "", "y z"]])
def test_texts_without_words_and_very_long_words_are_segmented(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    keys = pa.array(range(len(texts)), pa.int64())
    rows = pa.RecordBatch.from_arrays([keys, keys, pa.array(texts, pa.string())], ["id", "key", "text"])
    found = [r for batch in segmentation.sample_batches(iter([rows]), path, 2, 1.0) for r in batch.to_pylist()]
    assert all(r["decodes"] and bool(r["pieces"]) == bool(texts[r["id"]]) for r in found)
    assert {r["id"] for r in found} == set(range(len(texts)))


def test_encoding_and_decoding_give_the_text_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world\n x", None, "", " lead", "é‱ ▁ \x00", "z" * 500]
    encoded = segmentation.sampled_segmentations(table(spark, list(enumerate(texts))), path, samples=3)
    got = segmentation.decoded_texts(encoded, path).collect()
    assert all(r.decodes and r.text == (texts[r.id] or "") for r in got)
    assert len({(r.id, tuple(r.pieces)) for r in got}) == len(got)
    assert collections.Counter(r.id for r in got) == {0: 3, 1: 1, 2: 1, 3: 3, 4: 2, 5: 3}  # 4 has no third way


def test_a_repeated_id_is_one_text_of_the_training_sample(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(linear, "log_count_ratios", lambda texts, positive: sizes.append(len(texts)) or np.zeros(linear.FEATURES))
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "id long, label int")
    docs = table(spark, [(i, f"text {i}") for i in range(6)] + [(1, f"again {n}") for n in range(200)])
    toxicity.toxicity_scores(docs, labels)
    assert sizes == [6]


def test_disguised_words_are_restored(spark):
    # Made-up insults in disguise.
    docs = table(spark, [(i, "the idiot is a stupid moron and a total loser") for i in range(20)] + [(99, None)])
    model = toxicity.character_model(docs)
    disguised = ["an 1d10t", "s t u p i d", "moronnnn!", "l0s3r", "call 555 1234"]
    assert [toxicity.restored_text(t, model) for t in disguised] == ["an idiot", "stupid", "moron!", "loser", "call 555 1234"]
    # Disguises at the end, with one letter left, with long repetitions, and a whole spaced sentence.
    disguised = ["a mor0n and 1d107!", "s7up1d", "l0s3", "an idi" + "o" * 40 + "t", "x" * 40 + "1" + "y" * 40 + "z" * 4, "!!!", "well!"]
    assert [toxicity.restored_text(t, model) for t in disguised[:4]] == ["a moron and idiot!", "stupid", "lose", "an idiot"]
    assert [toxicity.restored_text(t, model) for t in disguised[5:]] == ["!!!", "well!"]
    sentence = "the idiot is a stupid moron and a total loser"
    restored = toxicity.restored_text(" ".join(sentence.replace(" ", "")), model).split()
    assert len({"idiot", "stupid", "moron", "total", "loser"} & set(restored)) >= 4
    assert len(toxicity.restored_text("a " * 5000, model).split()) >= 10


def test_archives_are_read_back_and_damage_is_set_aside(spark, scratch):
    big = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "http://a/ b", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"), (5, "", None)], "page_id long, url string, html string")
    folder = os.path.join(scratch, "archive")
    warc.write_archives(pages, folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    digest = hashlib.sha1(big.encode()).hexdigest()
    assert (rows["1"].record_type, rows["1"].refers_to, rows["1"].payload_bytes, rows["1"].payload_digest) == ("revisit", "2", len(big.encode()), digest)
    assert bytes(rows["2"].payload).decode() == big and {rows[i].record_type for i in "2345"} == {"response"}

    records = [warc.warc_record(i, None, b"text %d" % i, hashlib.sha1(b"text %d" % i).hexdigest(), 6, None) for i in range(4)]
    members = [gzip.compress(r) for r in records]
    broken = bytearray(members[1])
    broken[30] ^= 255  # damaged on purpose
    found = list(warc.salvage(members[0] + bytes(broken) + b"junk" + members[2] + records[3] + members[0][:20]))
    assert [r.get("record_id") for r in found] == ["0", None, "2", "3", None]
    assert found[1]["offset"] == len(members[0]) and found[1]["length"] == len(broken) + 4
    assert list(warc.salvage(b"")) == []


@pytest.mark.parametrize("level", [0, 9])
def test_valid_records_of_damaged_members_are_kept(level):
    texts = [np.random.default_rng(i).bytes(300) for i in range(5)]
    records = [warc.warc_record(i, None, t, hashlib.sha1(t).hexdigest(), 300, None) for i, t in enumerate(texts)]
    ids = lambda content: [r.get("record_id") for r in warc.salvage(content)]
    spoilt = records[1][:-50] + b"?" + records[1][-49:]  # damaged on purpose
    stream = gzip.compress(b"".join([records[0], spoilt, *records[2:4]]), level)
    assert ids(stream + gzip.compress(records[4])) == ["0", "2", "3", None, "4"]
    whole = gzip.compress(b"".join(records[:4]), level)
    assert ids(whole[:-100]) == ["0", "1", "2", None]
    assert ids(whole[:-100] + gzip.compress(records[4])) == ["0", "1", "2", None, "4"]


@pytest.mark.parametrize("shared", [0, 84])
def test_near_copies_are_found_beside_thousands_that_share_a_passage(spark, shared):
    size, pairs, common = 120, 60, passage(1, shared)
    rows = []
    for i in range(pairs):
        words = common + passage(3000 + i, size - shared)
        edited = list(words)
        for at in np.random.default_rng(i).choice(size, 12, replace=False):
            edited[at] = f"edited{at}x{i}"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    rows += [(-1 - i, " ".join(common + passage(5000 + i, size - shared))) for i in range(2000 if shared else 0)]
    classes = {r.id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(table(spark, rows)).collect()}
    assert sum(classes[2 * i] == classes[2 * i + 1] == (2 * i, 2) for i in range(pairs)) >= 0.9 * pairs
    assert all(classes[i] == (i, 1) for i, _ in rows if i < 0)
