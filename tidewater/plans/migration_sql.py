"""Reference SQL (DuckDB dialect) for the profile of the source tables: one query per column."""

from tidewater.plans.migration import SOURCE_TABLES
from tidewater.sources.schemas import RAW_TABLES


def _column_sql(table: str, column: str, is_text: bool) -> str:
    length = f'max(length("{column}"))' if is_text else "NULL"
    return (
        f"SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count, count(*) - count(\"{column}\") AS nulls, count(DISTINCT \"{column}\") AS distinct_values, "
        f'coalesce((SELECT count(*) FROM {table} WHERE "{column}" IS NOT NULL GROUP BY "{column}" ORDER BY 1 DESC LIMIT 1), 0) AS top_count, CAST({length} AS INTEGER) AS max_length FROM {table}'
    )


SOURCE_PROFILE_SQL = " UNION ALL ".join(_column_sql(table, f.name, f.dataType.typeName() == "string") for table in SOURCE_TABLES for f in RAW_TABLES[table])
