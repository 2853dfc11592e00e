"""Counts the tokens of whole texts under a unigram segmentation.

A text's words, each led by a blank mark, are split into the vocabulary pieces
with the highest total score.  The best score of a word's first characters
does not depend on what follows, so the distinct words of a batch are put in a
trie and each node is scored once for all the words that share it.  The node
where a word ends holds its token count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skylag.llm.text_arrays import slices
from skylag.llm.text_tables import read_text_table

BLANK_MARK = "▁"
_WORD_BREAK = r"[\x20\x09-\x0D]+"


def load_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model and their log probabilities.

    A model that only ranks its pieces, as byte-pair models do, gets those of
    Zipf's law: the piece of rank r is drawn in proportion to 1 / (r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    usual = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in usual]
    if scores == sorted(scores, reverse=True) and all(s == int(s) for s in scores):
        total = math.log(sum(1 / (r + 1) for r in range(len(usual))))
        scores = [-math.log(r + 1) - total for r in range(len(usual))]
    return dict(zip((model.id_to_piece(i) for i in usual), scores))


def trie_token_counts(words: list[str], scores: dict[str, float]) -> list[int]:
    """Token count of each word, in the given order.

    Sorted words visit their trie depth first: the stacks hold the scores and
    counts on the path to the current node, and a word adds only the nodes that
    it does not share with the word before.  A character outside the vocabulary
    counts as its UTF-8 bytes.  Of equally good splits, that with the longest
    last piece counts.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10.0
    counts = [0] * len(words)
    best, tokens, path = [0.0], [0], ""
    get = scores.get
    for at in sorted(range(len(words)), key=words.__getitem__):
        word = words[at]
        shared, most = 0, min(len(path), len(word))
        if path[:most] == word[:most]:
            shared = most
        else:
            while path[shared] == word[shared]:
                shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, n = -math.inf, 0
            for start in range(max(0, end - longest), end):
                s = get(word[start:end])
                if s is not None and best[start] + s > top:
                    top, n = best[start] + s, tokens[start] + 1
            if top == -math.inf or word[end - 1] not in scores and best[end - 1] + unknown > top:
                top, n = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            best.append(top)
            tokens.append(n)
        path = word
        counts[at] = tokens[-1]
    return counts


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Null, empty and blank texts have no tokens; repeated rows stay; other
    columns are ignored.  The vocabulary goes to every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                split = pc.split_pattern_regex(pc.fill_null(part.column("text").cast(pa.large_string()), ""), _WORD_BREAK)
                words = split.flatten().dictionary_encode()
                distinct = words.dictionary.to_pylist()
                # The empty strings around a text's outer blanks are no words.
                each = np.array(trie_token_counts([BLANK_MARK + w if w else "" for w in distinct], shared.value), np.int64)
                real = np.array([bool(w) for w in distinct], np.int64)
                index = words.indices.to_numpy()
                ends = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
                sums = [np.concatenate(([0], np.cumsum(x[index]))) for x in (real, each)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *[pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums]],
                                                 ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, by default under the piece model in the folder ``TOKENIZER_DIR`` names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_text_table(spark, tables_dir, "documents"), load_vocabulary(model_path))
