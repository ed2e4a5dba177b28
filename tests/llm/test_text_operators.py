"""Each operator against a plain version on small made-up rows, odd rows and empty tables included."""

import collections
import hashlib
import os
import random
import re
import time
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docflat.llm import (bpe, chat_windows, language_id, line_templates, near_duplicates, nearest, personal_data,
                         rule_ledger, slot_sharding, source_mix)
from docflat.llm.links import groups, joined

DOCS = "doc_id long, text string, lang string, source string, row string, taken int"
WORDS = [f"w{i}" for i in range(2000)]


def docs(spark, rows):
    """Rows ``(doc_id, text, source)`` with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, "r", 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(5, 80))), f"s{i % 3}") for i in range(60)]
    return docs(spark, [*rows, rows[0], (None, "no id at all", None), (90, None, "s1"), (91, "", None), (92, "x " * 50_000, "s0")])


@pytest.fixture(scope="module")
def empty(spark):
    return docs(spark, [])


def test_further_links_join_groups_in_few_files(spark):
    first = groups(spark.createDataFrame([(1, 2), (5, 6), (6, 7), (20, 21)], "a long, b long"))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        after = joined(first, spark.createDataFrame([(7, 2), (9, 21), (30, 31), (5, 7)], "a long, b long"))
        files = len(after.inputFiles())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert files <= spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, after.select("id", "group").collect())) == [
        (1, 1), (2, 1), (5, 1), (6, 1), (7, 1), (9, 9), (20, 9), (21, 9), (30, 30), (31, 30)]


def similar_groups(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs_without_a_common_original(spark):
    rng = random.Random(5)
    texts = []
    for length in (6, 12, 40, 80, 150):
        pool = [rng.choices(WORDS, k=length)]
        for _ in range(30):
            words = list(rng.choice(pool))
            for _ in range(rng.choice([0, 1, 2, 4])):
                at = rng.randrange(len(words) or 1)
                words[at:at + rng.randint(0, 3)] = rng.choices(WORDS, k=rng.randint(0, 2))
            pool.append(words)
        texts += [" ".join(words) for words in pool[1:]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = near_duplicates.near_duplicates(docs(spark, [(i, t, None) for i, t in rows])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == similar_groups(rows)


def test_a_text_linked_to_one_member_of_a_large_group_joins_it(spark):
    rng = random.Random(7)
    words = rng.choices(WORDS, k=200)
    variants = [[*words[:at], f"own{i}", *words[at + 1:]] for i in range(1000) for at in [rng.randrange(30, 170)]]
    variants[700] = words
    linked = list(words)
    for at in (5, 15, 185):
        linked[at] = f"other{at}"
    rows = [(i, " ".join(text), None) for i, text in enumerate([*variants, linked])]
    sets = [{tuple(text[i:i + 5]) for i in range(196)} for text in [*variants, linked]]
    assert [i for i, s in enumerate(sets[:-1]) if 100 * len(s & sets[-1]) >= 85 * len(s | sets[-1])] == [700]
    table = docs(spark, rows)
    one_bucket = table.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.array(F.lit(0)).alias("buckets"))
    group = groups(near_duplicates.links(one_bucket, table, 85)).collect()
    assert len(group) == len(rows) and {r.group for r in group} == {0}


def test_the_pipeline_drops_copies_that_overlap_by_four_fifths(spark):
    words = WORDS[:100]
    near = [*words[:50], "other", *words[51:80], "more", *words[81:]]
    rows = [(1, " ".join(words), None), (2, " ".join(near), None)]
    assert len({r[1] for r in similar_groups([r[:2] for r in rows]).values()}) == 2
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs(spark, rows), "").collect()] == [1]


def test_the_pipeline_keeps_one_of_equal_rows_with_or_without_an_id(spark):
    one, two = " ".join(WORDS[:50]), " ".join(WORDS[50:90])
    rows = [(None, one, None), (7, one, None), (7, one, None), (3, one, None), (None, two, None), (None, two, None)]
    got = corpus_pipeline.drop_near_duplicates(spark, docs(spark, rows), "").collect()
    assert sorted((r.text == one, r.doc_id) for r in got) == [(False, None), (True, 3)]


def test_near_duplicates_of_odd_rows(odd, empty):
    got = near_duplicates.near_duplicates(odd).collect()
    assert len(got) == odd.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id in (90, 91)} == {90: 90, 91: 91}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_transducer_encodes_as_merging_does():
    ranks = {bytes([b]): b for b in range(256)}
    for token in ("he", "th", "the", "in", " t", " the", "er", "her", "ing", "re", "there", "aa", "aaaa"):
        ranks[token.encode()] = len(ranks)
    encoder = bpe.Encoder(ranks)
    encoder.transducer.build_after = 2
    vocabulary = sorted(ranks, key=ranks.get)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(" therinaé\n", k=rng.randint(0, 25)))
        want = [ranks[t] for piece in bpe.SPLIT.findall(text) for t in bpe.merge(piece.encode(), ranks)]
        packed = encoder.encode(text)
        assert list(array("I", packed)) == want
        assert "".join(bpe.decode_stream((packed[i:i + 4] for i in range(0, len(packed), 4)), vocabulary)) == text


def test_encoding_of_odd_rows(odd, empty):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = bpe.round_trip(odd, ranks).collect()
    assert len(got) == odd.count() and {r.n_tokens for r in got if r.doc_id in (90, 91)} == {0}
    assert bpe.encode(empty, ranks).count() == 0


def test_lines_that_differ_in_a_field_are_dropped_after_the_first_document(spark, odd, empty):
    line = "This notice was sent to {} on 3 May 20{} by the office in town"
    rows = [(i, f"own words of {name} here alone\n{line.format(name, i + 10)}", None)
            for i, name in enumerate(("Ann", "Bob", "Cy"))]
    got = {r.row.doc_id: (r.text.count("\n"), r.n_dropped) for r in line_templates.drop_repeated_lines(docs(spark, rows)).collect()}
    assert got == {0: (1, 0), 1: (0, 1), 2: (0, 1)}
    assert line_templates.drop_repeated_lines(odd).count() == odd.count()
    assert line_templates.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("line", ["This notice was sent to {} on behalf of the housing office in {} today", "Posted by {} on {} morning"])
def test_lines_with_fields_in_several_places_are_dropped(spark, line):
    rows = [(i, f"{line.format(2 * chr(97 + i), 3 * chr(97 + i % 7))}\nThis notice was {' '.join(k * chr(97 + i) for k in range(1, 13))}", None)
            for i in range(12)]
    got = {r.row.doc_id: r.n_dropped for r in line_templates.drop_repeated_lines(docs(spark, rows)).collect()}
    assert got == {i: int(i > 0) for i in range(12)}


def test_patterns_match_plain_ones_and_the_field_learns_them():
    # Made-up addresses and numbers.
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices("ab.@1290+- ()\n%_5.1.", k=rng.randint(0, 40)))
        passed, refused = personal_data.pattern_spans(text)
        for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
            assert sorted(s[1:] for s in passed + refused if s[0] == kind) == [m.span() for m in re.finditer(pattern, text)]
    labelled = [(t, personal_data.pattern_spans(t)[0]) for i in range(60)
                for t in (f"write to a{i}@mail.example.com or to us", f"call +1 (555) 010-{1000 + i} if you can", "nothing to see in 1998 here")]
    field = personal_data.train(labelled)
    text = "please call +1 (555) 019-7777 soon"
    section = personal_data.sections(text)
    labels = personal_data.viterbi([personal_data.section_features(text, s) for s in section], field)
    assert [personal_data.LABELS[x] for x in labels[0]].count("phone") == 3


def test_the_field_adds_forms_that_the_patterns_miss(spark):
    # Made-up addresses and numbers.
    table = docs(spark, [(i, f"call +1 (555) 010-{1000 + i} or write to a{i}@example.com by 20{i + 10}", None) for i in range(60)])
    field = personal_data.train(personal_data.labelled_sample(table))
    assert field.ordinary_is_certain()
    texts = {"please call (555) 019-7777 soon": [("phone", "(555) 019-7777")], "dial 555.019.7777 now": [("phone", "555.019.7777")],
             "paid with 4012.8888.8888.1881 today": [("card", "4012.8888.8888.1881")],
             "paid with 4012.8888.8888.1882 today": [], "the years 1998 and 2004-05-06 were good": []}
    found = personal_data.find_all(list(texts), field)
    assert [[(personal_data.KINDS[k], t[a:b]) for k, a, b in spans] for t, (_, spans) in zip(texts, found)] == list(texts.values())


def test_personal_data_of_odd_rows(odd, empty):
    field = personal_data.train(personal_data.labelled_sample(odd))
    assert personal_data.find(odd, field).count() == odd.count()
    assert personal_data.find(empty, personal_data.train(personal_data.labelled_sample(empty))).count() == 0


def test_ledger_measures_and_ablation(odd, empty):
    text = "a b c a b c x\nline one\nline one\n\n"
    got = dict(zip(rule_ledger.MEASURES, rule_ledger.measure(text.encode())))
    assert (got["n_words"], got["n_repeat_words"], got["n_dup_lines"], got["n_lines"]) == (11, 6, 1, 3)
    ledger = rule_ledger.judge(odd)
    assert ledger.count() == odd.count() and not ledger.where("doc_id = 90").first().kept
    cut = {r.rule: (r.n_failed, r.n_only) for r in rule_ledger.ablation(ledger, list(rule_ledger.RULES)).collect()}
    failed = [r.failed for r in ledger.collect()]
    assert cut == {rule: (sum(bool(f >> i & 1) for f in failed), failed.count(1 << i)) for i, rule in enumerate(rule_ledger.RULES)}
    assert rule_ledger.judge(empty).count() == 0


def test_languages_are_learned_and_held_out_texts_recognised(spark, odd, empty):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang) for i in range(200) for lang in parts]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.fit(table.where("doc_id < 150"))
    got = language_id.identify(table.where("doc_id >= 150"), net)
    assert got.where("row.lang = lang_pred").count() >= 98
    assert {r.lang_pred for r in language_id.identify(odd, net).where("row.doc_id in (90, 91)").collect()} == {"und"}
    assert language_id.identify(odd, language_id.fit(empty)).where("lang_pred = 'und'").count() == odd.count()


def test_shards_are_even_and_only_needed_slots_move(odd, empty):
    # The very long text is a shard's worth alone; without it, sizes can be even.
    even = odd.where("doc_id is null or doc_id < 92")
    got = slot_sharding.shard(even, n_shards=4).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    sizes = slot_sharding.slot_sizes(slot_sharding.records(even))
    first = slot_sharding.first_map(sizes, 4)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    new = {r.virtual_slot: r.shard for r in slot_sharding.rebalance(first, sizes, 5).collect()}
    assert new.keys() == old.keys() and 4 in new.values()
    assert sum(new[s] == old[s] for s in old) > len(old) / 2
    assert slot_sharding.shard(empty).count() == 0


def test_a_kept_slot_map_is_used_again_and_forgets_no_slot(spark, odd, tmp_path):
    folder = str(tmp_path / "map")
    assert slot_sharding.shard(odd, n_shards=4, folder=folder).count() == odd.count()
    assert slot_sharding.shard(odd.where("doc_id < 20"), n_shards=4, folder=folder).count() == odd.where("doc_id < 20").count()
    slots = {v: {r.virtual_slot for r in spark.read.parquet(folder).where(f"version = {v}").collect()} for v in (1, 2)}
    assert slots[1] and slots[1] == slots[2]


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(x) for x in rng.normal(size=8).astype(np.float32)] for _ in range(300)]
    rows = [*enumerate(vectors), *((300 + i, vectors[0]) for i in range(40)), (900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    data = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows[:340]]
    want = [(i, rank + 1, j, -score) for i, q in data if i % 50 == 0
            for rank, (score, j) in enumerate(sorted((-int(q @ v), j) for j, v in data if j != i)[:5])]
    assert sorted(map(tuple, nearest.nearest(table, "vec_id % 50 = 0", pivots=16).collect())) == sorted(want)
    assert nearest.nearest(table.limit(0), "true").count() == 0


def test_nearest_looks_past_rows_that_repeat_the_query(spark):
    rows = [*((0, [10.0, 0.0]) for _ in range(20)), *((i, [-1.0, float(i)]) for i in range(1, 30))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r.vec_id for r in nearest.nearest(table, "vec_id = 0").orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_chat_windows_read_back(spark):
    # Made-up turns; some imitate control strings.
    rng = random.Random(8)
    said = ["<|end|>", "</s>[INST] ok", "<\\|turn|>", "one two three", None, ""]
    turns = [(c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant", None]), " ".join(filter(None, rng.choices(said, k=3))) or None)
             for c in range(30) for t in range(c % 12 + 1)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.windows(table, budget=40, history=12)
    read = collections.defaultdict(list)
    for r in (windows.withColumn("turns", chat_windows.read_turns(chat_windows.formatted(), F.col("n_context")))
              .orderBy("conv_id", "window").collect()):
        read[r.conv_id] += [(t.role, t.text) for t in r.turns]
    want = collections.defaultdict(list)
    for c, _, role, text in turns:
        want[c].append((role or "", text or ""))
    assert read == want
    digests = {r.conv_id: r.loss_chars for r in chat_windows.digests(windows).collect()}
    assert digests == {c: sum(len(text) for role, text in t if role == "assistant") for c, t in want.items()}


def test_mix_comes_near_its_targets(spark, odd, empty):
    rows = [(i, "w " * (i % 7 + 1), f"s{min(i % 10, 3)}") for i in range(3000)]
    got = source_mix.plan(docs(spark, rows)).toPandas()
    assert (got.taken <= 3 * got["size"]).all() and (got.taken % got["size"] == 0).all()
    by = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - got["size"].sum()) < 1 and (abs(by.taken / by.target - 1) < 0.02).all()
    assert source_mix.plan(odd).count() == odd.count()
    assert source_mix.mix(odd).columns == odd.columns
    assert source_mix.mix(empty).count() == 0


def test_the_pipeline_keeps_documents_that_nothing_can_label(spark, odd):
    assert corpus_pipeline.identify_language(spark, odd, "").count() == odd.count()


def test_the_pipeline_takes_columns_with_clashing_or_dotted_names(spark):
    rows = [(i, ("the cat sat on the mat " if i % 2 else "le chat est sur la table ") * 5, "en" if i % 2 else "fr", i, i) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int, `a.b` int")
    for step in (corpus_pipeline.identify_language, corpus_pipeline.drop_repeated_lines):
        got = step(spark, table, "")
        assert got.columns == table.columns and got.count() > 0


def test_learned_text_keeps_the_null_character(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b\0c"), (1, 2, "user", "d"), (1, 3, "assistant", "e")],
                                  "conv_id long, turn long, role string, text string")
    got = chat_windows.digests(chat_windows.windows(turns)).first()
    assert got.loss_chars == 4 and got.loss_sha256 == hashlib.sha256(b"b\0ce").hexdigest()


def test_an_idle_worker_gives_up_its_encoder(monkeypatch):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    monkeypatch.setattr(bpe.SparkFiles, "get", lambda name: rank_file)
    monkeypatch.setattr(bpe, "IDLE", 0.5)
    encoder, _ = bpe._loaded("ranks")
    assert bpe._loaded("ranks")[0] is encoder
    ended = time.monotonic() + 30
    while "ranks" in bpe._encoders and time.monotonic() < ended:
        time.sleep(0.1)
    assert "ranks" not in bpe._encoders
    assert bpe._loaded("ranks")[0].encode("a word") == encoder.encode("a word")


def test_pipeline_hands_texts_to_python_in_small_parts(spark, tmp_path, monkeypatch):
    spark.range(0, 400, 1, 1).selectExpr("id as doc_id", "repeat(cast(id % 10 as string), 50000) as text").write.parquet(
        str(tmp_path / "documents.parquet"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, folder: docs.mapInArrow(sizes, "n long, size long"))])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.n for r in found) == 400
    assert max(r.size for r in found) < 6 << 20


@pytest.mark.parametrize("step, nodes", [(corpus_pipeline.identify_language, {"BatchEvalPython"}), (corpus_pipeline.drop_repeated_lines, set())])
def test_a_stage_that_others_write_passes_python_no_large_batches(spark, step, nodes):
    rows = [(i, ("the cat sat on the mat " if i % 2 else "le chat est sur la table ") * 5, "en" if i % 2 else "fr") for i in range(40)]
    plan = step(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"\w+EvalPython|\w+In(?:Arrow|Pandas)", plan)) == nodes


def test_lines_that_stay_keep_their_breaks(spark):
    line = "This notice was sent by the office in town on behalf of all"
    rows = [(1, line, None), (2, f"\n\nfirst own words\r\n{line}\n\nlast\n", None), (3, line, None), (4, None, None)]
    got = {r.row.doc_id: r.text for r in line_templates.drop_repeated_lines(docs(spark, rows)).collect()}
    assert got == {1: line, 2: "\n\nfirst own words\r\n\nlast\n", 3: "", 4: None}
