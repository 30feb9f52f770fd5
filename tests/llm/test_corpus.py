"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footpath.llm import decontamination, key_parts, language, language_model, near_duplicates, quality, substring_dedup
from footpath.llm.bpe import decode_ids, encode_texts
from footpath.llm.chat import rotate_perspectives
from footpath.llm.language import identify_languages
from footpath.llm.language_model import language_model_scores
from footpath.llm.quality import language_references, quality_rules
from footpath.llm.queries import encoded_documents
from footpath.llm.substring_dedup import remove_repeated_passages
from footpath.llm.token_files import pack, place_ids, read_token_files, unpack, write_token_files
from footpath.llm.tokenizer import WordIds, load, met_words
from footpath.llm.toxicity import toxicity_scores
from footpath.llm.words import in_slices, read_batch
from footpath.session import new_work_folder

SCHEMA = "doc_id long, text string, lang string, id string, kept int"


def _words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, odd and long ones; two columns clash with results."""
    base, passage = _words(200, 1), " ".join(_words(60, 2))
    edited = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(base), " ".join(edited), " ".join(base).upper()]
    texts += [f"{' '.join(_words(40, k))} {passage}\n{' '.join(_words(30, k + 50))}" for k in range(3, 9)]
    texts += [None, "", "  \n ", "one", "One", "a  b   c \n d", "x " * 5000, " ".join(_words(20000, 99)), "café 中文 \U0001f600"]
    return [(k, t, "xx" if k % 2 else None, "clash", 7) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_equal_words_have_equal_hashes():
    batch = read_batch(pa.array([b"ab ba\tab", None, b"", b" AB"]))
    plain, folded = batch.hashes(), batch.hashes(fold_case=True)
    assert list(batch.words_per_doc) == [3, 0, 0, 1]
    assert plain[0] == plain[2] != plain[1] and plain[3] != plain[0] and folded[3] == folded[0]


def test_columns_and_batches_come_in_slices():
    column = pa.array(range(2500))
    for whole in (column, pa.record_batch([column], ["n"])):
        assert [len(part) for part in in_slices([whole, whole.slice(0, 7)])] == [1000, 1000, 500, 7]


def _assert_repeats_are_cut(texts: dict[int, str | None], found: DataFrame):
    first: dict[tuple[str, ...], int] = {}
    for k, text in texts.items():
        words = _split(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), k)
    got = {r.doc_id: r for r in found.collect()}
    for k, text in texts.items():
        words = _split(text)
        cut = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < k for j in range(i, i + 13)}
        assert (got[k].n_words, got[k].n_removed) == (len(words), len(cut))
        assert got[k].kept == " ".join(w for i, w in enumerate(words) if i not in cut)


def test_repeated_passages_equal_brute_force(docs, rows):
    _assert_repeats_are_cut({k: text for k, text, *_ in rows}, remove_repeated_passages(docs.drop("kept")))


def test_passages_of_other_blocks_are_cut_and_texts_shuffled_once(spark, monkeypatch, capsys):
    # Invented texts made of a few passages, some cut short, in many small blocks.
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
    monkeypatch.setattr(key_parts, "PART_BYTES", 1000)
    rng = random.Random(6)
    passages = [_words(25, 4000 + k) for k in range(30)]
    texts = {k: " ".join(w for p in rng.choices(passages, k=4) for w in p[: rng.randint(8, 25)]) for k in range(150)}
    found = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    _assert_repeats_are_cut(texts, found)
    found.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("ReusedExchange") == 2


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        words = _split(_fold(text))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {k: (len(sets[k]), label[k]) for k in sets}


def test_a_full_sketch_indexes_shared_keys_only(spark, monkeypatch, tmp_path):
    # Invented texts, a tenth of them with one word more; the sketch has far fewer cells than they have shingles.
    monkeypatch.setattr(near_duplicates, "new_work_folder", lambda *_: str(tmp_path / "work"))
    texts = [(k, " ".join(_words(60, 5000 + k % 180) + ["more"] * (k >= 180))) for k in range(200)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(texts, "doc_id long, text string"), max_sketch_bits=8)
    assert {r.id: r.component_id for r in found.collect()} == {k: k % 180 for k in range(200)}
    index = spark.read.parquet(str(tmp_path / "work/index"))
    assert 0 < index.select("id").distinct().count() <= 40 and index.groupBy("key").count().where("count = 1").isEmpty()


@pytest.mark.parametrize("size", [5, 19, 21, 60, 300])
@pytest.mark.parametrize("levels", [(1,), (2,), (3,), (0, 1, 2, 3)])
def test_similar_sets_share_a_key(size, levels):
    rng = np.random.default_rng(size)
    for _ in range(30):
        pool = rng.integers(1, 1 << 63, size + size // 4, dtype=np.uint64)
        level = rng.choice(levels, len(pool)).astype(np.uint8)
        a, b = np.arange(size), np.arange(len(pool) - size * 4 // 5, len(pool))
        shared = len(np.intersect1d(a, b))
        if 100 * shared < 80 * len(np.union1d(a, b)) or (level[a] == 0).any() and set(a) != set(b) and (level[np.intersect1d(a, b)] == 0).any():
            continue
        assert np.intersect1d(near_duplicates.set_keys(pool[a], level[a]), near_duplicates.set_keys(pool[b], level[b])).size


def test_benchmark_items_are_found_where_they_stand(spark):
    item, other = _words(30, 5), _words(25, 6)
    texts = [(1, " ".join(_words(70, 7) + item + _words(9, 8))), (2, " ".join(_words(90, 9))), (3, " ".join(item).upper()), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "too short")], "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 10, 1.0, 70, 30), (3, 10, 1.0, 0, 30)]


def test_changed_benchmark_items_equal_brute_force(spark):
    # Invented items, some with repeated words, copied with a few words changed, added or left out.
    rng = random.Random(4)
    items = {k: _words(rng.randint(5, 90), 1000 + k) for k in range(60)} | {k: (_words(4, k) * 12)[: 30 + k % 9] for k in range(60, 70)}
    texts = {}
    for k in range(400):
        copy = list(items[k % 70])
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = _words(rng.randint(0, 1), rng.random())
        texts[k] = _words(rng.randint(0, 30), 2000 + k) + copy + _words(rng.randint(0, 30), 3000 + k)

    def shingles(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    expected = {}
    for k, text in texts.items():
        own = shingles(text)
        for i, item in items.items():
            wanted = Counter(shingles(item))
            size = wanted.total()
            if not wanted.keys() & set(own):
                continue
            shared = [(Counter(own[at : at + size]) & wanted).total() for at in range(len(own) - size + 1)]
            best = max(shared, default=0)
            if 10 * best >= 8 * (2 * size - best):
                expected[k, i] = (best / (2 * size - best), shared.index(best), len(item))
    found = decontamination.benchmark_passages(
        spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string"),
    ).collect()
    assert len(found) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in found} == expected
    assert sum(similarity < 1 for similarity, *_ in expected.values()) > 50


def test_packed_values_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], dtype=np.uint32)
    for n in range(len(values) + 1):
        assert (unpack(*pack(values[:n]), n) == values[:n]).all()


def _definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_the_library_ids_in_order(spark, docs, rows):
    definition = _definition("word_bpe_49k.json")
    path = new_work_folder(spark, "token-files")
    write_token_files(docs, path, definition, end_id=2)
    tokenizer, start = Tokenizer.from_str(definition), 0
    tokenizer.no_truncation()
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for k, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[k].start, np.frombuffer(got[k].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_words_are_encoded_once_by_a_worker():
    definition = _definition("word_bpe_49k.json")
    ids = met_words(definition)["made-up{word}"]
    assert met_words(definition).get("made-up{word}") == ids
    assert np.frombuffer(ids, "<u4").tolist() == load(definition).encode("made-up{word}", add_special_tokens=False).ids


def test_capitals_and_punctuation_make_no_new_words():
    ids = WordIds(_definition("word_bpe_49k.json"))
    place_ids(pa.array(["Word word. word,\nWord! (word)"]), ids)
    assert set(ids) - {""} == {"word", ".", ",", "!", "(", ")"} and not ids.parts


def test_placed_ids_equal_the_library():
    # Invented pieces, among them signs that combine, odd white space and the names of special tokens.
    pieces = ["a", "The", "'s", "'S", "’s", "12", ".", "!!", "|", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "É", "e\u0301", "\u0338", "=", "ß", "İ", "中文", "\0", "²", "[", "\\", "x" * 70]
    rng, definition = random.Random(3), _definition("word_bpe_49k.json")
    texts = [None, ""] + ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(3000)]
    tokens, bounds = place_ids(pa.array(texts), WordIds(definition))
    for k, text in enumerate(texts):
        assert tokens[bounds[k] : bounds[k + 1]].tolist() == load(definition).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_punctuation_is_split_as_the_library_does(name):
    definition = _definition(name)
    ids = WordIds(definition)
    for sign in map(chr, range(33, 127)):
        for word in (f"a{sign}", f" {sign}{sign}B's{sign}1", f"x\n{sign}'ll"):
            assert np.frombuffer(ids[word], "<u4").tolist() == load(definition).encode(word, add_special_tokens=False).ids


def test_byte_pairs_equal_the_library(docs, rows):
    definition = _definition("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs, definition), definition).collect()}
    for k, text, *_ in rows:
        assert got[k].ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[k].decoded == (text or "")


def test_encoding_and_decoding_never_share_a_task(spark, docs, rows, tmp_path, capsys):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = encoded_documents(spark, str(tmp_path))
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    decoded = {r.doc_id: r.decoded_sha256 for r in found.collect()}
    assert decoded == {k: hashlib.sha256((text or "").encode()).hexdigest() for k, text, *_ in rows}


def test_quality_rules_on_odd_texts(docs, rows):
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(got) == len(rows)
    assert not any(got[k].kept for k, text, *_ in rows if len(_split(text)) < 50)
    repeated = next(k for k, text, *_ in rows if text and text.startswith("x x"))
    assert got[repeated].base_failed and got[repeated].n_repeat_words == 5000


def test_common_words_are_counted_wherever_they_stand(spark):
    # An invented language; all but one of the counted word's 60 places are in the first text.
    texts = [" ".join(["often"] * n + ["other"] * (5000 - n)) for n in (59, 1)]
    rows = spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string")
    (found,) = language_references(rows.where("text like 'often often%'").unionAll(rows.where("text not like 'often often%'")), "text", "lang")
    assert sorted(found.word_counts.tolist()) == [0, 60, 9940]


def test_languages_and_mixed_spans(spark):
    # Two invented languages with different letters.
    one, two = (" ".join("".join(random.Random(k).choices(letters, k=5)) for k in range(300)) for letters in ("abcde", "vwxyz"))
    rows = [(1, one, "one"), (2, two, "two"), (3, one[:600] + " " + two[:300], None), (4, None, None), (5, "12 34", None)]
    found = {r.id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang is not null").collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["one", "two", "one", "und", "und"]
    assert [s.lang for s in found[3].spans] == ["one", "two"]


def test_chat_has_every_perspective(spark):
    # An invented talk of three people.
    talk = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "<|im_end|>")]
    found = rotate_perspectives(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == 3 * len(talk)
    for r in found:
        target = r.rendered[r.target_start : r.target_start + r.target_length]
        assert (r.role == "assistant") == target.endswith("<|im_end|>") and r.rendered.count("<|im_end|>") == 1


def test_toxicity_tolerates_inserted_characters(spark):
    # Invented harmless words, and one invented insult.
    rng = random.Random(3)
    rows = [(k, " ".join(_words(30, k) + (["zorvux"] if k % 3 == 0 else []) + rng.sample(_words(50, 1), 5))) for k in range(240)]
    rows += [(900, "well zor-vux then"), (901, "well then"), (902, None)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id long, toxic int")
    found = {r.id: r for r in toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert all(found[k].predicted == int(k % 3 == 0) for k in range(200, 240))
    assert found[900].score > found[901].score and found[902].predicted == 0


def test_language_model_prefers_what_it_learned(spark, docs, rows):
    found = {r.id: r for r in language_model_scores(docs, "doc_id < 8").collect()}
    assert len(found) == len(rows) and all(r.score < 0 and r.base_score < 0 for r in found.values())
    assert found[8].bits_per_byte < found[18].bits_per_byte


def _tree_score(learned: list[bytes], text: bytes) -> float:
    """Log10 probability that a context tree over all of ``learned`` gives ``text``, node by node."""
    nodes, below = {}, {}

    def decisions(body):
        padded = b"\n" * 5 + body + b"\0"
        for i in range(5, len(padded)):
            for k in range(8):
                yield [(padded[i - d : i], 1 << k | padded[i] >> (8 - k)) for d in range(6)], padded[i] >> (7 - k) & 1

    for body in learned:
        for path, bit in decisions(body):
            for node in path:
                nodes.setdefault(node, [0, 0])[bit] += 1
            for parent, child in zip(path, path[1:]):
                below.setdefault(parent, set()).add(child)
    stop, weighted = {}, {}
    for node in sorted(nodes, key=lambda n: -len(n[0])):
        zeros, ones = nodes[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        split = sum(weighted[c] for c in below[node]) if len(node[0]) < 5 else own
        weighted[node] = np.logaddexp(own, split) - math.log(2)
        stop[node] = math.exp(own - weighted[node] - math.log(2)) if len(node[0]) < 5 else 1
    score = 0.0
    for path, bit in decisions(text):
        one = None
        for node in reversed([n for n in path if n in nodes]):
            own = (nodes[node][1] + 0.5) / (sum(nodes[node]) + 1)
            one = own if one is None else stop[node] * own + (1 - stop[node]) * one
        one = 0.5 if one is None else one
        score += math.log10(one if bit else 1 - one)
    return score


@pytest.mark.parametrize("held", [0, 60, 2_000_000])
def test_language_model_scores_rare_contexts_in_full(spark, monkeypatch, held):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_CODES", held)
    texts = [" ".join(_words(40, k % 7) + _words(20, k)) for k in range(12)] + ["", "\u00e9 new"]
    found = {r.id: r.score for r in language_model_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id < 8").collect()}
    learned = [t.encode() for t in texts[:8]]
    assert found == pytest.approx({k: _tree_score(learned, t.encode()) for k, t in enumerate(texts)}, rel=1e-9)


def test_contexts_with_the_same_last_byte_are_weighed_apart(spark):
    codes, _ = language_model.coded_bytes([b"ae be ce"])
    rows = spark.createDataFrame([(int(c),) for c in codes if c >> np.uint64(8) & np.uint64(255) == ord("e")], "code long")
    assert rows.select(language_model.context_group("code")).distinct().count() == 3


@pytest.mark.parametrize("operator", [
    lambda d: remove_repeated_passages(d.drop("kept")),
    near_duplicates.near_duplicate_components,
    quality_rules,
    lambda d: identify_languages(d, "true"),
    lambda d: language_model_scores(d, "true"),
    lambda d: toxicity_scores(d, d.select("doc_id", F.lit(1).alias("toxic"))),
    lambda d: encode_texts(d, _definition("byte_bpe_50k.json")),
])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.where("doc_id < 0")).count() == 0


def _plain_viterbi(scores: np.ndarray, penalty: float) -> float:
    total = np.zeros(scores.shape[1])
    for own in scores:
        total = np.maximum(total, total.max() - penalty) + own
    return float(total.max())


@pytest.mark.parametrize("seed", range(60))
def test_language_labels_have_the_best_total(seed):
    """Random word scores, among them two languages in turn with a third close behind throughout."""
    rng = np.random.default_rng(seed)
    n = int(rng.integers(3, 6))
    scores = -rng.exponential(rng.choice([0.5, 2, 6]), (int(rng.integers(1, 60)), n))
    if seed % 3 == 0:
        scores = np.repeat([[0.0, -2, -1], [-2, 0, -1]], 10, axis=0)
    labels = language.label_words(scores)
    total = scores[np.arange(len(labels)), labels].sum() - language.SWITCH_PENALTY * np.count_nonzero(np.diff(labels))
    assert total == pytest.approx(_plain_viterbi(scores, language.SWITCH_PENALTY))


def test_only_texts_without_letters_are_undetermined(spark):
    rows = [(0, "the cat and the dog", "en"), (1, "der Hund und die Katze", "de"), (2, "привет мир", None), (3, "中文", None), (4, "12 + 3 !", None), (5, None, None), (6, "", None)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang is not null").collect()
    assert {r.id for r in found if r.lang_pred == "und"} == {4, 5, 6}
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "de", "und") for r in found)


def test_short_texts_are_not_held_to_histograms(spark):
    """Texts of rare words and capitals, each just below and at the length from which it is compared."""
    usual = [(k, " ".join(f"{common} {rare}" for common, rare in zip(["the", "cat", "and", "dog"] * 30, _words(120, k))), "en") for k in range(30)]
    lengths = quality.MIN_WORDS_COMPARED - 1, quality.MIN_WORDS_COMPARED
    odd = [(100 + n, " ".join(_words(n, 77)), None) for n in lengths]
    size = quality.MIN_CHARACTERS_COMPARED
    capitals = ["".join(random.Random(k).choices("KLMNOPQRST", k=6)) for k in range(size // 6 - 1)]
    loud = [(200 + more, " ".join([*capitals, "X" * (5 + more)]), None) for more in (0, 1)]
    kept = {r.doc_id: r for r in quality_rules(spark.createDataFrame(usual + odd + loud, "doc_id long, text string, lang string")).collect()}
    assert all(kept[k].kept for k in range(30))
    assert [kept[100 + n].word_distance > quality.MAX_WORD_DISTANCE for n in lengths] == [True, True]
    assert [kept[100 + n].kept for n in lengths] == [True, False]
    assert [kept[200 + more].word_chars for more in (0, 1)] == [size - 1, size]
    assert all(kept[200 + more].character_distance > quality.MAX_CHARACTER_DISTANCE for more in (0, 1))
    assert [kept[200 + more].kept for more in (0, 1)] == [True, False]
