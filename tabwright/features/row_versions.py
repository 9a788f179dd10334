"""Apply multiple pipelines to the same rows in one scan by storing each pipeline's output in a struct column."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tabwright.functions.columns import quoted

ORIGINAL_COL = "__original"
# The identity lambda forces a whole-stage codegen boundary. Fused, the pipelines would exceed the JVM method size limit.
_UNFUSED_ORIGINAL_SQL = (
    f"transform(array({ORIGINAL_COL}), same -> same)[0] AS {ORIGINAL_COL}"
)


@dataclass(frozen=True)
class RowVersions:
    """``frame`` holds the input row in the ``ORIGINAL_COL`` struct. ``structs`` maps version ids to struct columns."""

    frame: DataFrame
    structs: Mapping[int, str]

    @classmethod
    def of(cls, df: DataFrame, version_ids: Iterable[int]) -> Self:
        return cls(
            df.select(struct("*").alias(ORIGINAL_COL)),
            dict.fromkeys(version_ids, ORIGINAL_COL),
        )

    def changed(
        self,
        version_id: int,
        step: Callable[[DataFrame], DataFrame],
        only: Iterable[str],
    ) -> Self:
        """Return a copy with ``step`` applied to one version, pruned to the columns in ``only``.

        The step must preserve all rows and pass through any columns it does not use.
        """
        result_df = step(self.frame.select("*", f"{self.structs[version_id]}.*"))
        struct_col = f"__version_{version_id}"
        other_cols = [
            name
            for name in self.frame.columns
            if name not in (ORIGINAL_COL, struct_col)
        ]
        df = result_df.selectExpr(
            _UNFUSED_ORIGINAL_SQL,
            *other_cols,
            f"struct({', '.join(map(quoted, only))}) AS {struct_col}",
        )
        return type(self)(df, {**self.structs, version_id: struct_col})

    def chosen(self, version_col: str, name: str) -> str:
        """Return a SQL expression that selects column ``name`` from the version identified by ``version_col``."""
        when_clauses = (
            f"WHEN {version_id} THEN {struct_col}.{quoted(name)}"
            for version_id, struct_col in self.structs.items()
        )
        return (
            f"CASE {quoted(version_col)} {' '.join(when_clauses)} END AS {quoted(name)}"
        )
