"""Column profile of the store: NULLs, sentinels and out-of-range scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.schemas import APPLICANT_COLUMNS, APPLICANTS, SCORE_COLUMNS

# Upper bounds the admission report flags, by score column.
SCORE_MAXIMA = {"gre": 340.0, "gre_aw": 6.0}


def data_quality_profile(applicants: DataFrame) -> DataFrame:
    """One row per store column with its NULL, sentinel and out-of-range counts.

    All 16 x 3 counts come from one aggregate over one scan; the single
    result row is then turned into 16 rows.
    """
    string_cols = {f.name for f in APPLICANTS.fields if f.dataType.typeName() == "string"}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in APPLICANT_COLUMNS:
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"{name}__null"))
        if name in SCORE_COLUMNS:
            sentinel = c == F.lit(-1.0)
        elif name in string_cols:
            sentinel = c == F.lit("None")
        else:
            sentinel = F.lit(False)
        aggs.append(F.count(F.when(sentinel, F.lit(1))).alias(f"{name}__sentinel"))
        if name in SCORE_MAXIMA:
            out_of_range = c > F.lit(SCORE_MAXIMA[name])
        else:
            out_of_range = F.lit(False)
        aggs.append(F.count(F.when(out_of_range, F.lit(1))).alias(f"{name}__range"))
    row = applicants.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__null").alias("n_null"),
                    F.col(f"{name}__sentinel").alias("n_sentinel"),
                    F.col(f"{name}__range").alias("n_out_of_range"),
                )
                for name in APPLICANT_COLUMNS
            ]
        )
    )
    return row.select("n_rows", per_column.alias("p")).select(
        "p.column_name", "n_rows", "p.n_null", "p.n_sentinel", "p.n_out_of_range"
    )


def _profile_sql(name: str, kind: str) -> str:
    sentinel = {"score": f"{name} = -1.0", "text": f"{name} = 'None'"}.get(kind, "false")
    out_of_range = f"{name} > {SCORE_MAXIMA[name]}" if name in SCORE_MAXIMA else "false"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null,"
        f" count(*) FILTER (WHERE {sentinel}) AS n_sentinel,"
        f" count(*) FILTER (WHERE {out_of_range}) AS n_out_of_range FROM applicants"
    )


# Reference SQL (DuckDB dialect) over a view named applicants.
DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(
        f.name,
        "score" if f.name in SCORE_COLUMNS else "text" if f.dataType.typeName() == "string" else "other",
    )
    for f in APPLICANTS.fields
)
