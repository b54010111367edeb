"""Token counts under a unigram piece model, shared along a trie of distinct words.

The best split of a word depends only on its prefixes. Walking the distinct words in sorted order
is a depth-first walk of their trie: the scores of a shared prefix are computed once, and only the
current path is held. Each word's count is stored at its end and added up for every document.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sheetfold.llm.words import closing_mark
from sheetfold.session import ship_library

#: Opens every word, as in the vocabulary's own pieces.
WORD_START = "▁"
#: Words whose counts a Python worker remembers, from one task to the next.
REMEMBERED_WORDS = 1_000_000
_known_counts: dict[str, dict[bytes, int]] = {}


def piece_scores(model_file: str) -> dict[str, float]:
    """A log-probability for every ordinary piece of a sentencepiece vocabulary.

    The file ranks its pieces by how early they were merged. Their frequency is taken to fall with
    the rank (Zipf's law).
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (k + 2) for k in range(len(pieces))))
    return {p: -math.log(k + 2) - total for k, p in enumerate(pieces)}


def count_pieces(words: Iterable[str], scores: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Each distinct word with the number of pieces in its most likely split.

    Of equally likely splits, one with fewer pieces counts. A character that no piece covers counts
    one token for each of its UTF-8 bytes.
    """
    longest = max(map(len, scores), default=1)
    rare = min(scores.values(), default=0.0) - 10
    find = scores.get
    last, best = "", [(0.0, 0)]  # best[d]: score of the path's first d characters, and minus their pieces
    for word in sorted(set(words)):
        marked = WORD_START + word
        shared = len(os.path.commonprefix((last, marked)))
        del best[shared + 1:]
        for end in range(shared + 1, len(marked) + 1):
            n_bytes = len(marked[end - 1].encode())
            score, pieces = best[end - 1]
            top = (score + rare * n_bytes, pieces - n_bytes)
            for start in range(max(0, end - longest), end):
                if (own := find(marked[start:end])) is not None:
                    score, pieces = best[start]
                    if (score + own, pieces - 1) > top:
                        top = (score + own, pieces - 1)
            best.append(top)
        last = marked
        yield word, -best[-1][1]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_words and n_tokens for every row of ``docs`` (doc_id, text).

    Words are split at ASCII white space; a comma or full stop that ends a word is a token. A null or blank text has no tokens. Repeated rows are counted
    alike; other columns are ignored.
    """
    ship_library(docs.sparkSession)
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_counts.setdefault(model_file, {})
        for batch in batches:
            texts = [(t or b"").split() for t in batch.column(1).to_pylist()]
            words = set().union(*texts)
            if len(known) + len(words) > REMEMBERED_WORDS:
                held = {w: known[w] for w in words if w in known}
                known.clear()
                known.update(held)
            new = [w for w in words if w not in known]
            stems = {w: w[:-1] if closing_mark(w) else w for w in new}
            unseen = {w: w.decode(errors="replace") for w in set(stems.values()) if w not in known}
            counts = dict(count_pieces(unseen.values(), scores.value))
            known.update((w, counts[s]) for w, s in unseen.items())
            known.update((w, known[s] + 1) for w, s in stems.items() if s != w)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array([sum(map(known.__getitem__, text)) for text in texts], pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(count, "doc_id long, n_words long, n_tokens long"))


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The piece vocabulary in a folder of tokenizers (default: the one TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and token counts of all ``documents``."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_file())
