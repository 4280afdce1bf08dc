"""Incremental token counting that avoids re-encoding the full text after edits.

`count` encodes each text once and stores a segment tree of its pre-tokens in a column, which can be
persisted with the corpus. `apply_edits` then re-encodes only the segments around each edit.
"""

import base64
import os
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
)

from reelrank.llm.columns import map_texts, unwrap_row, with_fields, wrap_row
from reelrank.llm.kernels import segment_tree
from reelrank.runtime import share

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used by GPT-2 and derived tokenizers.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TREE_SCHEMA = "struct<characters: array<int>, tokens: array<int>>"


class TokenCounter:
    """Token counter for a byte-level BPE vocabulary. Special tokens are treated as ordinary text.

    `vocabulary` is a file of base64 tokens and their ranks, which only needs to be accessible from
    the submitting machine. It defaults to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory.
    """

    def __init__(self, vocabulary: str | Path | None = None):
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = (
            line.rpartition(b" ") for line in path.read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self.encoding = tiktoken.Encoding(
            path.stem,
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def count(self, documents: DataFrame) -> DataFrame:
        """Add `n_tokens` and `token_tree` for each full `text`. Null or empty text has 0 tokens."""
        broadcast_encoding = share(documents.sparkSession, self.encoding)
        token_counts = map_texts(
            "text",
            lambda texts: segment_tree.build_trees(
                texts, broadcast_encoding.value.encode_ordinary
            ),
            f"n_tokens bigint, token_tree {_TREE_SCHEMA}",
        )
        return with_fields(documents, token_counts)

    def apply_edits(self, counted: DataFrame, edits: DataFrame) -> DataFrame:
        """Update `text`, `n_tokens` and `token_tree` in `counted`, and add `encoded_chars`.

        Each edit (`doc_id, step, start, end, replacement`) replaces the zero-based character range
        `start` to `end` in the text produced by earlier steps. Edits are ordered by step (nulls
        first), then by position. All edits, including duplicates, apply to every row with that id.
        Positions are clamped to the text; a null `end` inserts and a null `replacement` deletes.
        Edits with a null `start` or a null or unknown `doc_id` are ignored. Null text is treated as
        empty when edited, and rows without edits are unchanged. A document and all its edits must
        fit in a single row.
        """
        broadcast_encoding = share(counted.sparkSession, self.encoding)
        edit_sql = """named_struct('step', step, 'start', bigint(start),
            'end', bigint(coalesce(end, start)), 'replacement', coalesce(replacement, ''))"""
        edits_by_document = (
            edits.dropna(subset=["doc_id", "start"])
            .groupBy("doc_id")
            .agg(sort_array(collect_list(expr(edit_sql))).alias("edits"))
        )
        df = wrap_row(counted, doc_id=col("doc_id")).join(
            edits_by_document, "doc_id", "left"
        )

        def edit_batch(*columns: list) -> list[tuple | None]:
            encode = broadcast_encoding.value.encode_ordinary
            return [
                row[2] and segment_tree.apply_text_edits(*row, encode)
                for row in zip(*columns)
            ]

        text, tree = (
            when(isnotnull("edits"), col("row")[field])
            for field in ("text", "token_tree")
        )
        result_schema = f"text string, tree {_TREE_SCHEMA}, encoded bigint"
        df = df.withColumn(
            "edited", map_texts(text, edit_batch, result_schema, tree, col("edits"))
        )
        return unwrap_row(
            df,
            text=coalesce("edited.text", "row.text"),
            n_tokens=coalesce(col("edited.tree.tokens")[1], "row.n_tokens"),
            token_tree=coalesce("edited.tree", "row.token_tree"),
            encoded_chars=coalesce("edited.encoded", lit(0)),
        )
