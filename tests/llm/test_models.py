"""Vector search, learned models, audits and mixing on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from powerlens.llm import fixity, language, mixing, neighbours, toxicity


def nearest_by_force(rows, asked, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = set()
    for q in asked:
        if q in usable:
            found = [(-float(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            out |= {(q, rank, i) for rank, (_, i) in enumerate(sorted(found)[:k], 1)}
    return out


def test_neighbours_with_odd_vectors(spark):
    rnd = np.random.default_rng(1)
    rows = [(i, np.round(rnd.normal(size=4), 1).tolist()) for i in range(30)]
    rows += [(40 + i, [1.0, 0.0, 0.0, 0.0]) for i in range(8)]
    rows += [(60, None), (61, []), (62, [0.0] * 4), (63, [1.0, None, 0.0, 0.0]), (64, [1.0, float("nan"), 0.0, 0.0]), (65, [float("inf")] * 4), (None, [1.0] * 4), (66, [1.0, 2.0]), (67, [3.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 4 = 0 or vec_id >= 60"), k=5, probes=8).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == nearest_by_force(rows, [i for i, _ in rows if i is not None and (i % 4 == 0 or i >= 60)], 5)


def test_neighbours_of_few_vectors_are_all_of_them(spark):
    rows = [(i, np.eye(64)[i].tolist()) for i in range(6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert neighbours.nearest_vectors(vectors, vectors.where("vec_id = 0")).count() == 5
    assert neighbours.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_neighbour_recall(spark):
    x = np.random.default_rng(2).normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()}
    score = x[::20] @ x.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -9
    true = {(20 * i, int(j)) for i, row in enumerate(np.argsort(-score, 1)[:, :20]) for j in row}
    assert len(got) == 3000 and len(got & true) >= 0.9 * len(true)


LETTERS = {"aa": "abcde", "bb": "cdefg"}


def made_text(rnd, lang):
    return " ".join("".join(rnd.choice(LETTERS[lang]) for _ in range(5)) for _ in range(12))


def test_languages_of_unseen_words(spark):
    rnd = random.Random(4)
    train = [(i, lang, made_text(rnd, lang)) for i in range(200) for lang in LETTERS] + [(1, None, "zzz"), (2, "aa", None)]
    model = language.learn_languages(spark.createDataFrame(train, "doc_id long, lang string, text string"))
    asked = [(i, made_text(rnd, lang), lang) for i in range(40) for lang in LETTERS]
    odd = [(None, None, "und"), (900, "", "und"), (901, "12 ½ _ !", "und"), (902, "漢字", None)]
    got = language.identify_languages(spark.createDataFrame(asked + odd, "doc_id long, text string, score string"), model).collect()
    assert len(got) == len(asked) + len(odd)
    known = [(r["lang_pred"], r["text"]) for r in got]
    assert sum((lang, text) in known for _, text, lang in asked) >= 0.95 * len(asked)
    by_text = {r["text"]: r for r in got}
    assert all(by_text[t]["lang_pred"] == want for _, t, want in odd if want)
    assert by_text["漢字"]["lang_pred"] in LETTERS and all(0 <= r["score"] <= 1 for r in got)


def test_no_labelled_language(spark):
    model = language.learn_languages(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert language.identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), model).first()["lang_pred"] == "und"


def test_every_entry_counts_in_all_languages(spark):
    """The languages are made up for the test."""
    rows = [(1, "aa", "shared shared shared other"), (2, "bb", "most most most most shared shared")]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert {"other", "most", "shared"} <= model.entries.keys()
    assert np.exp(model.logs[model.entries["shared"]]) == pytest.approx([3.5 / 5, 2.5 / 7])


def test_toxicity_knows_every_frequent_term(spark):
    """The insults are made up for the test: 700 words of different beginnings, each in six toxic texts."""
    insult = lambda i: "".join("bcdfghjklm"[int(d)] for d in f"{i % 700:03}") + "zorgg"
    rows = [(i, f"you {insult(i)} there" if i < 4200 else f"you are there {i}", int(i < 4200)) for i in range(8400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table, table)
    assert all(model.score(f"you {insult(i)} there") > 0.5 for i in range(700)) and model.score("you are there") < 0.5


def test_toxicity_learns_terms_and_stems(spark):
    """The texts and their insulting terms are made up for the test."""
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
    docs, labels = [], []
    for i in range(600):
        text, toxic = [word() for _ in range(40)], i % 5 == 0
        if toxic:
            text[rnd.randrange(40)] = rnd.choice(["idiot", "moron", "zorgg" + word()])
            text[rnd.randrange(40)] = rnd.choice(["scum", "zorgg" + word()])
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id long, text string")
    model = toxicity.learn_toxicity(table, spark.createDataFrame([x for x in labels if x[0] % 2] + [(900, None)], "doc_id long, toxic int"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    right = sum((got[i] >= 0.5) == bool(toxic) for i, toxic in labels if i % 2 == 0)
    assert right >= 0.97 * 300 and got[900] == got[901] < 0.5


@pytest.mark.parametrize("toxic", [[], [1], [0]])
def test_toxicity_without_both_classes(spark, toxic):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(1, t) for t in toxic], "doc_id long, toxic int"))
    assert (toxicity.score_toxicity(docs, model).first()["score"] > 0.5) == (toxic == [1])


def test_audit_finds_damaged_records(spark):
    """The damage is made up for the test."""
    pages = [(i, f"http://h/{i}", f"<p>{i}</p>" * (1 + i * 37 % 900)) for i in range(2500)] + [(2600, None, None)]
    records = fixity.to_warc_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    hit = [7, 1500, 2600]
    bad = records.selectExpr("archive", "position", f"if(position in {tuple(hit)}, cast(reverse(cast(record as string)) as binary), record) as record")
    found = fixity.audit_replicas(records, bad).collect()
    where = {(r["archive"], r["offset"]): r["position"] for r in fixity.index_records(records).collect()}
    assert sorted(where[r["archive"], r["offset"]] for r in found) == hit and {r["status"] for r in found} == {"changed"}
    assert fixity.audit_replicas(records, records).count() == 0
    lost = fixity.audit_replicas(records, records.where("position != 2499")).collect()
    assert [(r["status"], where[r["archive"], r["offset"]]) for r in lost] == [("missing", 2499)]
    assert fixity.audit_replicas(records, records.limit(0)).where("status = 'missing'").count() == 2501


def test_audit_matches_a_plain_comparison(spark, monkeypatch):
    """Lost, added, shortened and lengthened records, made up for the test, each give one row."""
    monkeypatch.setattr(fixity, "LEAF_BYTES", 500)
    rnd = random.Random(8)
    good = {(a, p): bytes(rnd.randrange(256) for _ in range(rnd.randrange(90))) for a in ("x", "y", "z") for p in range(0, 900, 2)}
    bad = dict(good)
    for key in rnd.sample(sorted(good), 12):
        change = rnd.randrange(3)
        if change == 0:
            del bad[key]
        else:
            bad[key] = bad[key][:-5] if change == 1 else bad[key] + b"more"
    bad |= {("x", 1): b"added", ("y", 901): b"added", ("new", 4): b"added"}
    bad = {k: v for k, v in bad.items() if k[0] != "z" or k[1] > 10}
    table = lambda rows: spark.createDataFrame([(a, p, bytearray(r)) for (a, p), r in rows.items()], "archive string, position long, record binary")
    want = {k: "missing" if k not in bad else "extra" if k not in good else "changed" for k in good.keys() | bad.keys() if good.get(k) != bad.get(k)}
    found = fixity.audit_replicas(table(good), table(bad)).collect()
    places = lambda rows: {(r["archive"], r["offset"], r["digest"]): (r["archive"], r["position"]) for r in fixity.index_records(table(rows)).collect()}
    old, new = places(good), places(bad)
    got = {(new if r["status"] == "extra" else old)[r["archive"], r["offset"], r["primary_digest"] or r["replica_digest"]]: r["status"] for r in found}
    assert got == want and len(found) == len(want)


def flow(groups, slot):
    """Blocks that one member of each group should have had after ``slot`` slots."""
    low, high = 0.0, max(blocks / weight for blocks, weight, _ in groups)
    for _ in range(100):
        middle = (low + high) / 2
        short = sum(m * min(n, w * middle) for n, w, m in groups) < slot
        low, high = (middle, high) if short else (low, middle)
    return [min(n, w * high) for n, w, _ in groups]


@pytest.mark.parametrize("groups", [
    [(6000, 2.0, 1), (3500, 1.0, 1)],
    [(9000, 0.9, 1), (3, 0.1 / 400, 400)],
    [(50, 5.0, 1), (90, 3.0, 2), (7, 1.0, 3), (40, 0.1, 1)],
    [(1 + i * 7 % 40, 1.0 + i * i, 1 + i % 3) for i in range(23)],
    [(5, 1.0, 1)],
])
def test_schedule_stays_within_one_block(groups):
    had = [[0] * m for _, _, m in groups]
    for slot, (g, turn) in enumerate(mixing.schedule(groups), 1):
        block, member = divmod(turn, groups[g][2])
        assert had[g][member] == block
        had[g][member] += 1
        if slot % 7 == 0 or slot < 500:
            assert all(abs(n - target) < 1 + 1e-6 for own, target in zip(had, flow(groups, slot)) for n in own)
    assert had == [[n] * m for n, _, m in groups]


def test_each_of_many_sources_keeps_its_weight(spark):
    rows = [(i, "big") for i in range(5400)] + [(10_000 + i, f"host{i % 600}") for i in range(1200)]
    weights = {"big": 0.9} | {f"host{i}": 0.1 / 450 if i < 300 else 0.05 / 450 for i in range(600)}
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_rows=1).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(len(rows))) and all(r["stream"] == r["source"] for r in got)
    seen = dict.fromkeys(weights, 0)
    for n, r in enumerate(got[:6000], 1):
        seen[r["source"]] += 1
        if n % 500 == 0:
            assert all(abs(seen[s] - n * w) < 1 + 1e-6 for s, w in weights.items())


def test_every_row_is_mixed_once(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 4}", i) for i in range(900)] + [(None, None, 1), (5, "big", 2), (5, "big", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position int")
    got = mixing.mix_sources(docs, {"big": 1.0, "s0": 2.0, "s1": 1.0, "s2": 1.0}, block_rows=4).orderBy("position").collect()
    assert len(got) == len(rows) and len({r["position"] for r in got}) == len(rows)
    early = [r["stream"] for r in got[:160]]
    assert abs(early.count("s0") - 2 * early.count("big")) <= 8
    assert mixing.mix_sources(docs.limit(0)).count() == 0
