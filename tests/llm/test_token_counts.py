import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from stellate.llm.token_counts import SPACE, PieceCounter, Vocabulary, count_tokens, read_vocabulary


def encode_length(vocabulary, words):
    """The same vocabulary in a full tokenizer."""
    pieces = [("<unk>", 0.0)] + list(vocabulary.pieces.items())
    if vocabulary.byte_fallback:
        pieces += [(f"<0x{b:02X}>", -1e9) for b in range(256)]
    t = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    t.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(),
                                               pre_tokenizers.Metaspace(SPACE, "always")])
    return [len(t.encode(w, add_special_tokens=False).ids) for w in words]


@pytest.mark.parametrize("ties", [True, False])
def test_small_vocabularies_match_the_tokenizer(ties):
    rng = random.Random(6)
    for _ in range(30):
        names = {"".join(rng.choice(SPACE + "abcé") for _ in range(rng.randrange(1, 5))) for _ in range(25)}
        vocabulary = Vocabulary({p: -float(rng.randrange(1, 4)) if ties else -rng.random() * 9 for p in sorted(names)},
                                False)
        words = ["".join(rng.choice("abcéx") for _ in range(rng.randrange(1, 14))) for _ in range(60)]
        assert [PieceCounter(vocabulary).count(w) for w in words] == encode_length(vocabulary, words)


def test_documents_with_a_public_vocabulary(spark, small):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "source")
    odd = spark.createDataFrame([(-1, None, "x"), (-2, "", "x"), (-3, " \n", "x"), (-4, "\U0001f600\U0001f600a 語 zzz", "x")],
                                docs.schema)
    rows = docs.unionAll(odd)
    got = {r.doc_id: r.n_tokens for r in count_tokens(rows, vocabulary).collect()}
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    want = dict(zip(texts, encode_length(Vocabulary(vocabulary.pieces, True), texts.values())))
    assert got == want and got[-1] == got[-2] == got[-3] == 0


def test_merge_ranks_count_nearly_as_the_merges_do(spark, small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{small}/documents.parquet").where("text is not null")
    merges = sentencepiece.SentencePieceProcessor(model_file=path)
    want = sum(len(merges.encode(" ".join(r.text.split()))) for r in docs.select("text").collect())
    got = count_tokens(docs, read_vocabulary(path)).groupBy().sum("n_tokens").first()[0]
    assert abs(got - want) < 0.03 * want


def test_rows_without_an_id_repeated_rows_and_other_columns(spark):
    vocabulary = Vocabulary({SPACE: -1.0, "a": -1.0, SPACE + "a": -1.5}, False)
    rows = [(None, "a aa", 1), (None, None, 2), (5, "a", 3), (5, "a", 3), (6, "a" * 200_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, N_TOKENS int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_tokens) for r in count_tokens(docs, vocabulary).collect())
    assert got == [(0, 0, 0), (0, 2, 3), (5, 1, 1), (5, 1, 1), (6, 1, 200_000)]
    assert count_tokens(docs.where("false"), vocabulary).count() == 0
