"""Language, pieces, mixture, shards and exact copies against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tariffscope.llm import exact, language, mixing, pieces, queries, sharding
from tariffscope.llm.common import in_fold
from tests.conftest import sf_dir


def test_language_of_held_out_documents(spark):
    judged = queries.document_languages(spark, sf_dir("sf0.01")).where("held_out")
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    right = judged.join(docs, "doc_id").select((F.col("lang_pred") == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97


def test_language_of_odd_texts(spark, documents, odd_rows):
    taught = documents([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "le chat", None), (4, None, "fr")])
    profiles = language.language_profiles(taught)
    assert {r["lang"] for r in profiles.select("lang").distinct().collect()} == {"en", "de"}
    judged = language.identify_language(documents([*odd_rows, (9, "123 ...")]), profiles)
    found = {r["doc_id"]: (r["language"]["lang"], r["language"]["score"]) for r in judged.collect()}
    assert judged.count() == len(odd_rows) + 1
    assert found[1] == found[2] == found[3] == found[9] == ("und", 0.0)
    assert found[4][0] == "en" and 0 < found[4][1] <= 1
    nothing = language.identify_language(documents([(1, "the cat")]), language.language_profiles(documents([])))
    assert nothing.first()["language"]["lang"] == "und"


def test_letter_grams_of_a_long_text_are_whole(monkeypatch):
    text = "Élan vital, ÉLAN 42 vital"
    whole = language.gram_counts([text])
    monkeypatch.setattr(language, "_STEP", 4)
    parts = language.gram_counts([text])
    assert [a.tolist() for a in whole] == [a.tolist() for a in parts]
    words = Counter(re.findall("[a-zé]+", text.lower()))
    assert dict(zip(*map(np.ndarray.tolist, whole)))[ord("v")] == sum(w.count("v") * n for w, n in words.items())


def test_pieces_equal_the_library(spark, documents, odd_rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    more = [" a", "a  b ", "▁▁a", "a▁ ▁b", "tab\there", "\x00x", "<s> </s> <unk>", "東京都に住む", "ﬁ ½ Å"]
    texts = [t for _, t in odd_rows] + more
    encoded = pieces.encode_pieces(documents(list(enumerate(texts))), model).select("doc_id", "pieces.*").collect()
    assert len(encoded) == len(texts)
    for row in encoded:
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids)


def test_word_table_starts_anew_when_full():
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = pieces.WordTable(library, size=2)
    for text in ("one two three", "four one", "two five"):
        assert np.frombuffer(table.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_fitted_shares_meet_all_targets():
    tokens = np.array([[[10.0, 5], [3, 7]], [[20, 1], [2, 2]]])
    wanted = [np.array([0.5, 0.5]), np.array([0.7, 0.3]), np.array([0.6, 0.4])]
    fitted = mixing.fit_shares(tokens, wanted)
    for axis, share in enumerate(wanted):
        np.testing.assert_allclose(fitted.sum(axis=tuple({0, 1, 2} - {axis})), share, atol=1e-6)
    assert mixing.fit_shares(np.zeros((2, 2)), [np.array([0.5, 0.5])] * 2).sum() == 0


def test_a_rare_value_does_not_shrink_the_sample():
    wanted = [np.array([0.6, 0.4]), np.array([0.95, 0.05])]
    for rare in (0, 1, 30):
        tokens = np.array([[60_000.0, rare], [40_000, rare]])
        chance = mixing.sample_cells(tokens, wanted)
        assert (chance * tokens).sum() > 0.95 * tokens.sum()
        assert (chance[:, 1] > 0.9).all()


def test_values_without_a_target_are_sampled_too(documents):
    rows = [(i, "one two three", ("en", "de", "it", None)[i % 4], "web") for i in range(400)]
    mixed = mixing.mix_sources(documents(rows), {"lang": {"en": 0.5, "de": 0.5}})
    assert mixed.where("mix.probability < 0.9").count() == 0


def test_any_large_source_is_brought_to_its_share(documents):
    rows = [(i, "one two three", "en", "large" if i % 3 == 0 else f"s{i % 40}") for i in range(1200)]
    mixed = mixing.mix_sources(documents(rows), {"source": 0.05, "lang": {"en": 1.0}})
    weights = {r[0]: r[1] for r in mixed.groupBy(F.col("source") == "large").agg(F.sum("mix.probability")).collect()}
    assert abs(weights[True] / sum(weights.values()) - 0.05) < 1e-3 and weights[False] > 790


def test_limits_spare_ordinary_values():
    assert mixing.limited_shares({"a": 60, "b": 40}, 100, 0.05) == {}
    assert mixing.limited_shares({"a": 100}, 100, 0.05) == {}
    assert mixing.limited_shares({"a": 80, "b": 15}, 100, 0.05) == {"a": 15 / 35}
    assert mixing.limited_shares({"a": 60}, 100, 0.05)["a"] == pytest.approx(0.05)


def test_mixture_meets_its_shares(spark, documents, odd_rows):
    mixed = queries.document_mixture(spark, sf_dir("sf0.01"))
    weight = F.sum(F.col("tokens") * F.col("probability"))
    by_lang = {r["lang"]: r["w"] for r in mixed.groupBy("lang").agg(weight.alias("w")).collect()}
    for lang, share in queries.MIXTURE["lang"].items():
        assert abs(by_lang[lang] / sum(by_lang.values()) - share) < 1e-3
    odd = mixing.mix_sources(documents([*odd_rows, (9, "x y", None, None)]), {"source": {"web": 0.5}, "lang": {}})
    assert odd.count() == len(odd_rows) + 1
    assert odd.where("mix.sampled IS NULL OR mix.probability NOT BETWEEN 0 AND 1").count() == 0
    assert mixing.mix_sources(documents([]), {"source": {"web": 0.5}}).count() == 0


def test_shards_are_even_and_gapless(documents, odd_rows):
    rows = odd_rows + [(i, f"text {i}") for i in range(100, 333)]
    placed = sharding.assign_shards(documents(rows), 5).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == len(rows) and set(slots) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(documents([]), 5).count() == 0


def test_a_new_shard_moves_few_keys():
    counts = dict.fromkeys(range(sharding.SEGMENTS), 1)
    homes = [{run[0]: run[3] for run in sharding.fill_shards(counts, n)} for n in (8, 9)]
    moved = sum(homes[0][s] != homes[1][s] for s in counts)
    assert moved < 0.35 * len(counts)


def test_ring_orders_follow_the_points_clockwise():
    orders = sharding.ring_orders(4, points=3, segments=4096)
    first = [o[0] for o in orders]
    for segment, order in enumerate(orders):
        if segment % 64 == 0:
            assert order == list(dict.fromkeys(first[segment:] + first[:segment]))


def test_exact_copies(documents, odd_rows):
    rows = odd_rows + [(i, "hot  text") for i in range(50, 90)] + [(90, "hot text"), (91, "hottext!")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    found = exact.exact_duplicates(documents(rows), sample=1.0).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    wanted = Counter((g[2], min(members)[2], len(members)) for members in groups.values() for g in members)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == wanted
    assert exact.exact_duplicates(documents([])).count() == 0


def test_folds(documents):
    rows = documents([(1, ""), (None, "")]).select(in_fold("doc_id", 3, 1).alias("x")).collect()
    assert rows[1]["x"] is False
