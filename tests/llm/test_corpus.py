"""Corpus operators against plain Python on small rows. All texts and personal data are made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm import (
    bpe, factors, jobs, line_rules, minhash, mixing, records, repeats, suffixes, surrogates, toxicity, vectors, work)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n)) + "."

    base, passage = prose(120), prose(60)
    texts = [None, "", "  \n\t", "one", "One  Two", "one two", base, base, base.replace(base.split()[50], "changed"),
             prose(50) + "\n" + passage + "\n" + prose(40), passage + " " + prose(30), "aa " * 90, prose(4000),
             "x" * 3000, "日本語 <|endoftext|> \r\n\n  don't 123", prose(30) + " " + passage + " " + passage]
    made = [(i, t, None if i % 5 == 0 else "en", [None, "a", "b"][i % 3], 0, "clash", 1) for i, t in enumerate(texts)]
    return made + [made[6], (None, prose(80), "en", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def key(row):
    return tuple((x is not None, x) for x in row)


def same_rows(df, expected):
    assert sorted(map(tuple, df.collect()), key=key) == sorted(expected, key=key)


def shingles(text, n):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates(docs, rows, nothing):
    sets = [shingles(row[1], 2) for row in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = [min((r[0] for r, g in zip(rows, group, strict=True) if g == own and r[0] is not None), default=None) for own in group]
    expected = [(r[0], len(s), c, r[0] == c) for r, s, c in zip(rows, sets, least, strict=True)]
    same_rows(minhash.near_duplicates(docs, 2).select("doc_id", "n_shingles", "component_id", "kept"), expected)
    assert minhash.near_duplicates(nothing, 2).count() == 0


def test_near_duplicates_of_repeated_rows(spark, monkeypatch):
    # Without leaders, all pairs are found where they share a posting list.
    monkeypatch.setattr(minhash, "LEADERS", 0)
    words = [f"word{i}" for i in range(200)]
    made = [(i, " ".join([*words[:60 * i], f"other{i}", *words[60 * i + 1:]])) for i in range(1, 4)]
    docs = spark.createDataFrame([*made, made[0]], "doc_id long, text string")
    assert {row[0] for row in minhash.near_duplicates(docs, 2).select("component_id").collect()} == {1}


def test_variants_below_the_limit_are_not_stored_as_pairs(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        result = work.stored(df, name)
        sizes.append(result.count())
        return result

    monkeypatch.setattr(minhash, "stored", counted)
    # Every text replaces other words of the same base, so that two of them have a similarity of about 0.7.
    rng = random.Random(3)
    made = [(i, " ".join(f"other{i}" if rng.random() < 0.045 else f"word{j}" for j in range(400))) for i in range(200)]
    sets = [shingles(text, 2) for _, text in made]
    links = [(a, b) for b in range(200) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = list(range(200))
    for _ in range(200):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = minhash.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), 2).select("doc_id", "component_id")
    same_rows(found, list(enumerate(least)))
    assert max(sizes) <= 50 * len(made)


def test_repeated_passages(docs, rows, nothing, monkeypatch):
    tokens = [words_of(row[1]) for row in rows]
    count = collections.Counter(tuple(w[i:i + 35]) for w in tokens for i in range(len(w) - 34))
    expected = []
    for row, w in zip(rows, tokens, strict=True):
        gone = {i + k for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected.append((row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    same_rows(factors.without_repeated_passages(docs), expected)
    monkeypatch.setattr(repeats, "COMMON", 1)
    same_rows(factors.without_repeated_passages(docs), expected)
    assert factors.without_repeated_passages(nothing).count() == 0


def test_a_common_passage_is_not_gathered_in_one_group(spark, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(50))
    made = spark.createDataFrame([(i, f"{' '.join(f'own{i}x{k}' for k in range(40))} {passage} end{i}") for i in range(300)],
                                 "doc_id long, text string").repartition(4)

    def decide(table):
        assert table.num_rows == 0 or max(collections.Counter(table.column("key").to_pylist()).values()) <= 50
        return factors._factors(table, 35)

    monkeypatch.setattr(repeats, "COMMON", 50, raising=False)
    alphabet = repeats.Alphabet(factors._word_codes, 35, factors.GRAM, False)
    spans = repeats.with_repeats(made, alphabet, decide, keep_first=False).collect()
    assert all({k for s in row["spans"] for k in range(s["start"], s["end"])} == set(range(40, 90)) for row in spans)


def test_repeated_strings(docs, rows, nothing, monkeypatch):
    order = [(-1 if row[0] is None else row[0], (row[1] or "").encode()) for row in rows]
    first = {}
    for doc, data in sorted(order):
        for i in range(len(data) - 99):
            first.setdefault(data[i:i + 100], (doc, i))
    expected = []
    for row, (doc, data) in zip(rows, order, strict=True):
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if first[data[i:i + 100]] < (doc, i):
                gone[i:i + 100] = b"\1" * 100
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        expected.append((row[0], len(data), sum(gone), len(re.findall(b"\1+", gone)), kept))
    same_rows(suffixes.without_repeated_strings(docs), expected)
    monkeypatch.setattr(repeats, "COMMON", 1)
    same_rows(suffixes.without_repeated_strings(docs), expected)
    assert suffixes.without_repeated_strings(nothing).count() == 0


def test_tokens_equal_the_library_and_decode(docs, rows, nothing):
    text = jobs.tokenizer_text()
    library = Tokenizer.from_str(text)
    encoded = bpe.encode_texts(docs, text)
    expected = [(r[0], library.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in rows]
    same_rows(bpe.decode_ids(encoded, text).select("row.doc_id", "ids", "decoded"), expected)
    assert bpe.encode_texts(nothing, text).count() == 0


def test_neighbouring_texts_keep_their_own_tokens():
    import pyarrow as pa

    spec = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    library = Tokenizer.from_str(spec)
    texts = ["x <|endof", "text|> y", "<|endoftext|>", "", "hello  ", "world ", None, " a\n", "\nb", "end 5", "5<|endof", "<|endoftext|>text|>", "c  "]
    ids, offsets = bpe.ByteBpe(spec).memo().encode(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert got == [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_token_records_round_trip(docs, rows, nothing):
    text = jobs.tokenizer_text()
    library = Tokenizer.from_str(text)
    folder, index = records.write_token_records(docs, text)
    read = records.read_token_records(folder, index).orderBy("start").collect()
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in read]
    assert sorted(ids) == sorted([*library.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows)
    assert [row["start"] for row in read] == [0, *np.cumsum([len(i) for i in ids])[:-1].tolist()]
    assert [row["doc_id"] for row in read] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    assert records.read_token_records(*records.write_token_records(nothing, text)).count() == 0
    damaged = bytearray(records.frame(b"abcd"))
    damaged[13] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(damaged))


def test_line_rules(docs, rows, nothing):
    expected = []
    for row in rows:
        w = words_of(row[1])
        count = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if count[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in (row[1] or "").split("\n") if words_of(line)]
        expected.append((row[0], len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", row[1] or "")),
                         len(lines) - len(set(lines)), len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w)))
    report = line_rules.quality_report(docs)
    same_rows(report.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert report.where("row.doc_id = 12").first()["kept"] and not report.where("row.doc_id = 13").first()["kept"]
    assert line_rules.quality_report(nothing).count() == 0


def test_menu_lines_are_removed(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    report = line_rules.quality_report(spark.createDataFrame([(1, f"Home | News | Shop | Help\n{good}")], "doc_id long, text string")).first()
    assert report["kept"] and report["cleaned"] == good


def test_mixture_targets(spark, docs, nothing):
    made = spark.range(30_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 20 + 1).cast("int")).alias("text"),
                                      F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    plan = mixing.mixing_plan(made).groupBy("row.source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).collect()
    assert sum(row["target"] for row in plan) == pytest.approx(sum(row["size"] for row in plan))
    assert all(abs(row["taken"] - row["target"]) < 0.05 * row["target"] and row["most"] <= 3 for row in plan)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_surrogates_are_consistent_and_distinct(docs, rows, nothing):
    secret = b"made up"
    text = "Mr. Carl Doe, jane.d@mail.org, +1 (423) 555-7379, 4111 1111 1111 1111, 10.1.2.3. Doe wrote again: jane.d@mail.org."
    new, count = surrogates.replace_entities(text, secret)
    assert count >= 8 and not any(part in new for part in ("Doe", "jane.d", "555-7379", "4111 1111", "10.1.2.3"))
    assert len(set(re.findall(r"\S+@\S+?\.com", new))) == 1 and surrogates.replace_entities(text, secret)[0] == new
    assert len({surrogates.reshaped(f"{i:03d}", secret, "t") for i in range(1000)}) == 1000
    card = re.sub(r"\D", "", surrogates.card_surrogate("4111 1111 1111 1111", secret))
    assert surrogates.luhn_digit(card[:-1]) == card[-1]
    same_rows(surrogates.with_surrogates(docs, secret).where("n_replaced = 0").select("row.doc_id", "text"),
              [(r[0], r[1]) for r in rows])
    assert surrogates.with_surrogates(nothing, secret).count() == 0


@pytest.mark.parametrize("text, private", [
    ("Yesterday John Smith wrote from 2001:db8::8a2e:370:7334, call +14235557379.", ["John", "Smith", "8a2e", "4235557379"]),
    ("Hier Camille Dubois a appelé le 06 12 34 56 78 ou +33 6 12 34 56 78.", ["Camille", "Dubois", "12 34 56"]),
    ("Gestern rief Jürgen Schäfer an: +49 30 1234567 oder 030/1234567.", ["Jürgen", "Schäfer", "1234567"]),
    ("Ayer María García López llamó al 612 34 56 78 o al +34 912 345 678.", ["María", "García", "López", "34 56 78", "345 678"]),
    ("Вчера Ольга Смирнова звонила: +7 495 123-45-67, 8 (495) 123-45-67.", ["Ольга", "Смирнова", "123-45-67"]),
])
def test_private_data_in_each_language(text, private):
    """All people and numbers are made up for the test."""
    new, count = surrogates.replace_entities(text, b"made up")
    assert count >= 4 and not [part for part in private if part in new]


def test_plain_numbers_and_nouns_stay():
    text = "Am 01.02.2023 um 12:30:45 gab Peter Wasser aus, das Wasser kostet 0.123456789 oder x[1::2]."
    assert surrogates.replace_entities(text, b"made up") == (text, 0)


def test_names_never_meet_and_stay_the_same_everywhere():
    """All names are made up for the test."""
    names = [f"{a}{b}{c}" for a in ("Ber", "Mül", "Mul", "Sto", "Ka") for b in ("ler", "man", "ta", "ß", "") for c in ("", "n", "s", "er", "é")]
    texts = [surrogates.replace_entities(f"Mr. {name} met Mrs. {other}.", b"made up")[0]
             for name, other in zip(names, names[1:] + names[:1], strict=True)]
    first, second = zip(*(re.findall(r"M\w+\. (\w+)", text) for text in texts), strict=True)
    assert len(set(first)) == len(set(names)) and second == first[1:] + first[:1]


def test_toxicity_on_held_out_texts(spark, nothing):
    rng = random.Random(2)
    made = [(i, " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(30))
             + (" nasty!! vile" if i % 8 == 0 else "")) for i in range(1200)]
    docs = spark.createDataFrame([*made, (None, None), (5000, "")], "doc_id long, text string")
    confirmed = docs.where("doc_id < 800 and doc_id % 8 = 0").select("doc_id")
    model = toxicity.train(docs.where("doc_id < 800"), confirmed, 0.125)
    scores = {row[0]: row[1] for row in toxicity.score(docs, *model).select("row.doc_id", "score").collect()}
    assert all((scores[i] >= 0.7) == (i % 8 == 0) for i in range(800, 1200)) and scores[5000] < 0.7
    assert [row[0] for row in toxicity.score(docs, *toxicity.train(nothing, nothing.select("doc_id"), 0.1)).select("score").distinct().collect()] == [0.0]


def test_toxic_words_outside_the_sample_count(spark, monkeypatch):
    """All texts are made up for the test."""
    monkeypatch.setattr(toxicity, "POSITIVE_DOCS", 40)
    monkeypatch.setattr(toxicity, "UNLABELLED_DOCS", 100)
    made = [(i, f"alpha beta gamma{i % 7} " + ("" if i % 4 else f"vile{i // 4 % 50}")) for i in range(4000)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    model = toxicity.train(docs, docs.where("doc_id % 4 = 0").select("doc_id"), 0.25)
    new = spark.createDataFrame([(i, f"alpha beta vile{i}") for i in range(50)] + [(50, "alpha beta")], "doc_id long, text string")
    scores = {row[0]: row[1] for row in toxicity.score(new, *model).select("row.doc_id", "score").collect()}
    assert all((scores[i] >= 0.7) == (i < 50) for i in scores)


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    made = [*base, *(base[:20] + 0.12 * rng.normal(size=(20, 16))), *(3 * base[:5])]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    table += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [1.0, 2.0]), (0, table[0][1])]
    unit = {n: np.array(v) / np.linalg.norm(v) for n, (i, v) in enumerate(table) if i < 100 or i == 104}
    links = {n: [m for m in unit if m != n and len(unit[m]) == len(v) and unit[m] @ v >= 0.95] for n, v in unit.items()}
    group = {n: row[0] for n, row in enumerate(table)}
    for _ in table:
        for n, others in links.items():
            group[n] = min([group[n], *(group[m] for m in others)])
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    same_rows(vectors.near_duplicate_vectors(frame), [
        (row[0], len(links.get(n, [])), group[n], row[0] == group[n]) for n, row in enumerate(table)])
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_pipeline_runs_on_irregular_rows(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "text"} <= set(result.columns) and result.count() > 500


def test_plain_numbers_stay_and_long_runs_take_no_time():
    import time

    for text in ("In 1914 1918 1939 1945 wars", "ISBN 978-3-16-148410-0", "ISBN 9783161484100 again"):
        assert surrogates.replace_entities(text, b"key") == (text, 0)
    start = time.perf_counter()
    run = "aB3_-x" * 50_000
    assert surrogates.replace_entities(f"{run} me@example.org", b"key")[1] == 1
    assert time.perf_counter() - start < 20


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "Some words here. " * 9, "en", "a", 3, 4)], "doc_id long, text string, lang string, source string, `a.b` int, `my col` int")
    for result in (surrogates.with_surrogates(docs, b"key"), mixing.mix_sources(docs), line_rules.quality_report(docs)):
        assert result.count() == 1


def test_groups_of_near_copies_without_ids_share_a_key(spark):
    words = [f"word{i}" for i in range(300)]
    made = [(None, " ".join(words)), (None, " ".join([*words[:-1], "other"])), (None, "something else"), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).select("group_key").collect()
    assert sorted(collections.Counter(row[0] for row in found).values()) == [1, 1, 2]


def test_near_vectors_meet_across_many_lists(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(2000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    side = rng.normal(size=base.shape)
    side -= (side * base).sum(1)[:, None] * base
    side /= np.linalg.norm(side, axis=1)[:, None]
    # Every second partner lies just within the threshold, the others just outside.
    cosine = np.where(np.arange(2000) % 2, 0.951, 0.949)[:, None]
    made = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * side])
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(4000), "embedding": made.tolist()}))
    found = vectors.near_duplicate_vectors(frame).toPandas().set_index("vec_id")["n_links"]
    wanted = (made @ made.T >= 0.95).sum(1) - 1
    got = found.loc[range(4000)].to_numpy()
    assert (got <= wanted).all() and got.sum() >= 0.99 * wanted.sum() > 0
