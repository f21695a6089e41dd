"""Load point and rectangle files into typed tables, quarantining malformed lines.

Each input line contains an ID and the geometry text, separated by a tab. A load overwrites ``<target>/typed``
with the valid rows and ``<target>/quarantine`` with the malformed rows, including their raw text and ``fault``:
``missing``, ``too_few_tokens`` or ``bad_number``. With ``strict``, a malformed row fails the load before
anything is written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions import text
from tilewise.functions.geometry import BOUNDS, POINT
from tilewise.operators.prepare import with_bounds, with_point
from tilewise.sources.text_files import read_delimited


class MalformedInputError(ValueError):
    """Raised when a strict load encounters a line that cannot be parsed."""


@dataclass(frozen=True)
class GeometryLoader:
    """Loader for one geometry type; use :data:`POINTS` or :data:`RECTANGLES`."""

    kind: str
    coordinates: tuple[str, ...]
    decode: Callable[[DataFrame, str], DataFrame]
    keeps_text: bool

    def run(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        strict: bool = False,
        encoded: bool = False,
    ) -> None:
        id_col = f"{self.kind}_id"
        raw_df = read_delimited(
            spark, source, f"{id_col} bigint, {self.kind} string", encoded=encoded
        )
        parsed_df = self.decode(raw_df, self.kind).selectExpr(
            "*",
            f"""CASE WHEN {self.coordinates[0]} IS NOT NULL THEN NULL
                     WHEN {text.is_blank(self.kind)} THEN 'missing'
                     WHEN NOT {text.has_fields(self.kind, ",", len(self.coordinates))} THEN 'too_few_tokens'
                     ELSE 'bad_number' END AS fault""",
        )
        invalid_df = parsed_df.filter("fault IS NOT NULL").select(
            id_col, self.kind, "fault"
        )
        if strict and (invalid_row := invalid_df.first()):
            raise MalformedInputError(
                f"line {invalid_row[id_col]} of {source} is unreadable: {invalid_row.fault}"
            )
        valid_df = parsed_df.filter("fault IS NULL").drop("fault")
        invalid_df.write.parquet(f"{target}/quarantine", mode="overwrite")
        (valid_df if self.keeps_text else valid_df.drop(self.kind)).write.parquet(
            f"{target}/typed", mode="overwrite"
        )

    def outcomes(self, spark: SparkSession, target: str) -> DataFrame:
        """Return the ID, nullable coordinates and nullable ``fault`` of every typed and quarantined row."""
        schema = f"{self.kind}_id bigint, {', '.join(f'{name} double' for name in self.coordinates)}, fault string"
        return spark.read.schema(schema).parquet(
            f"{target}/typed", f"{target}/quarantine"
        )


POINTS = GeometryLoader("point", POINT, with_point, keeps_text=False)
RECTANGLES = GeometryLoader("rectangle", BOUNDS, with_bounds, keeps_text=True)
