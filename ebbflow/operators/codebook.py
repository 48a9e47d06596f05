"""Dictionary-encode string columns with few common values, so that wide rows are cheap to shuffle and sort."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    posexplode,
)

from ebbflow.operators.ranking import get_top_n_per_group

# Each code occupies one byte of a bigint. Code 0 is reserved for values missing from the codebook.
MAX_CODES = 255
CODES_PER_WORD = 8
MAX_VALUE_LENGTH = 80


class Codebook:
    """Dictionary encoding for selected ``values`` of each string column. Lossless for any choice of values.

    All other values are stored as strings in a fallback array, which is null in most rows. Packed columns are
    equal if and only if the original columns are, so rows can be grouped and joined without decoding.
    """

    def __init__(self, values: Mapping[str, Sequence[str]], name: str = "texts"):
        self._values = {
            column: list(vocabulary)[:MAX_CODES]
            for column, vocabulary in values.items()
        }
        self._words = {
            f"_{name}_{index}": word_cols
            for index, word_cols in enumerate(batched(values, CODES_PER_WORD))
        }
        self._rest = f"_{name}_rest"
        self._packed = [*self._words, self._rest] if values else []

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Codebook:
        """Build a codebook from the most frequent short values of each column. Scans ``df`` eagerly."""
        values = {column: [] for column in columns}
        if columns:
            exploded = df.select(posexplode(array(*columns)).alias("number", "value"))
            counts = (
                exploded.where(octet_length("value") <= MAX_VALUE_LENGTH)
                .groupBy("number", "value")
                .count()
            )
            top_values = get_top_n_per_group(
                counts, ["number"], [desc("count"), asc("value")], MAX_CODES
            )
            for row in sorted(top_values.collect(), key=lambda row: row.position):
                values[columns[row.number]].append(row.value)
        return cls(values)

    def only(self, columns: Collection[str], name: str = "texts") -> Codebook:
        """Return a codebook restricted to ``columns``. Codebooks that pack the same DataFrame need different names."""
        return Codebook(
            {
                column: vocabulary
                for column, vocabulary in self._values.items()
                if column in columns
            },
            name,
        )

    def packed_names(self, columns: Collection[str]) -> list[str]:
        """Return the column names after packing. ``columns`` must include the codebook's columns."""
        return [
            *(column for column in columns if column not in self._values),
            *self._packed,
        ]

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the codebook's columns with their packed form."""
        if not self._values:
            return df
        codes = {
            f"_code_{column}": coalesce(
                array_position(_string_array_literal(vocabulary), col(column)), lit(0)
            )
            for column, vocabulary in self._values.items()
        }
        words = {
            name: expr(
                " | ".join(
                    f"shiftleft(_code_{column}, {8 * byte})"
                    for byte, column in enumerate(word_cols)
                )
            )
            for name, word_cols in self._words.items()
        }
        unencoded_sql = ", ".join(
            f"if(_code_{column} = 0, {column}, null)" for column in self._values
        )
        fallback = expr(
            f"if(coalesce({unencoded_sql}) IS NULL, null, array({unencoded_sql}))"
        )
        return (
            df.withColumns(codes)
            .withColumns(words | {self._rest: fallback})
            .drop(*codes, *self._values)
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the packed columns with the original ones."""
        return (
            df.withColumns(self.originals()).drop(*self._packed) if self._values else df
        )

    def originals(self) -> dict[str, Column]:
        """Return the expressions that decode a packed row, keyed by original column name."""
        codes = {
            column: expr(f"shiftright({name}, {8 * byte}) & {MAX_CODES}")
            for name, word_cols in self._words.items()
            for byte, column in enumerate(word_cols)
        }
        return {
            column: coalesce(
                _string_array_literal([None, *self._values[column]])[code],
                get(self._rest, index),
            )
            for index, (column, code) in enumerate(codes.items())
        }


def _string_array_literal(values: Sequence[str | None]) -> Column:
    """Build a string array from a single JSON literal, avoiding one Spark call per element."""
    return from_json(lit(json.dumps(values)), "array<string>")


EMPTY_CODEBOOK = Codebook({})
