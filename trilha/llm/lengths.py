"""Exact statistics of encoded document lengths, for every context limit at once.

Documents are counted by their number of tokens.  Running sums over that histogram answer
how many documents fit a limit, how many tokens they hold, and how many tokens are left
when longer ones are cut.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.session import ship_package

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space so long that the pattern's search for its end overflows the tokenizer's stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Merge ranks of a byte-level vocabulary: one base64 token and its rank per line.

    By default the file ``VOCABULARY`` in the folder named by the environment variable TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_counter(ranks: dict[bytes, int]) -> Callable[[str | None], int]:
    """Counts the tokens of a text of any length and content."""
    import tiktoken

    encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    one_piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def count(text: str | None) -> int:
        text, n, at = text or "", 0, 0
        for space in _LONG_SPACE.finditer(text):
            # the pattern makes white space one piece, but leaves its last character to a word that follows
            end = space.end() - (space.end() < len(text))
            n += len(encoding.encode_ordinary(text[at:space.start()])) + len(one_piece.encode_ordinary(text[space.start():end]))
            at = end
        return n + len(encoding.encode_ordinary(text[at:]))

    return count


def encoded_lengths(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens) of every row, over the whole text; 0 for a null or empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary is of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(sent.value)
        for batch in batches:
            sizes = list(map(count, batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length, which also answers for a context limit of that many tokens.

    - n_documents: documents of exactly this length
    - documents_within, tokens_within: documents no longer than the limit, and their tokens
    - share_within: ``documents_within`` as a share of all documents; the smallest length whose
      share reaches q is the exact q-quantile
    - documents_over: longer documents
    - truncated_tokens: tokens left when these are cut at the limit

    A limit between two lengths has the row of the shorter one, plus ``documents_over`` tokens for
    each token above it.  An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    # One row per distinct length: bounded by the longest document, not by their number.
    upward = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("documents_within", F.sum("n_documents").over(upward))
            .withColumn("tokens_within", F.sum(F.col("n_documents") * F.col("n_tokens")).over(upward))
            .withColumn("all", F.sum("n_documents").over(Window.partitionBy()))
            .withColumn("share_within", F.col("documents_within") / F.col("all"))
            .withColumn("documents_over", F.col("all") - F.col("documents_within"))
            .withColumn("truncated_tokens", F.col("tokens_within") + F.col("documents_over") * F.col("n_tokens"))
            .drop("all"))
