"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in each package's ``sql`` directory. They are written for clarity rather than
scale, and the tests compare every query's result with that of its statement. A statement may
reference the input tables and any other statement by file name, and may apply the macros below to
a bare column.
"""

import re
from pathlib import Path

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"
_INTEGER_SQL_TEMPLATE = r"regexp_extract(strip({0}), '^(-?[0-9]+)(\.0)?$', 1)"
SQL_MACROS = {
    "as_date": """CASE
        WHEN regexp_matches(strip({0}), '0000') THEN NULL
        WHEN regexp_full_match(strip({0}), '[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}')
        THEN try_strptime(strip({0}), '%d/%m/%Y')::DATE
        WHEN regexp_full_match(strip({0}), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(strip({0}) AS DATE) END""",
    "as_time": """CASE WHEN regexp_full_match(strip({0}), '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
        THEN strip({0})::TIME END""",
    "as_decimal": """CASE WHEN regexp_full_match(strip({0}), '-?[0-9]+([,.][0-9]+)?')
        THEN try_cast(replace(strip({0}), ',', '.') AS DECIMAL(34, 15)) END""",
    "as_int": f"try_cast({_INTEGER_SQL_TEMPLATE} AS INTEGER)",
    "as_bigint": f"try_cast({_INTEGER_SQL_TEMPLATE} AS BIGINT)",
    "as_code": r"regexp_replace({0}, '\.0$', '')",
    "short_name": f"""nullif(regexp_replace(
        regexp_replace({{0}}, '(?i)^{_WHITESPACE_PATTERN}*Dia d[eoa]?{_WHITESPACE_PATTERN}+', ''),
        '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')""",
    "without_comma": f"regexp_replace({{0}}, ',{_WHITESPACE_PATTERN}*$', '')",
    "tidy": "nullif(strip({0}), '')",
    "strip": f"regexp_replace({{0}}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
}


def list_statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a self-contained query, inlining dependencies as CTEs and expanding macros."""
    files = list_statement_files()
    *dependencies, (_, query) = _load_with_dependencies(name, files).items()
    if dependencies:
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in dependencies
        )
        query = f"WITH {ctes}\nSELECT * FROM (\n{query})"
    for macro, template in SQL_MACROS.items():
        fragments = re.split(rf"\b{macro}\(([^()]+)\)", query)
        fragments[1::2] = [
            template.replace("{0}", column) for column in fragments[1::2]
        ]
        query = "".join(fragments)
    return query


def _load_with_dependencies(name: str, files: dict[str, Path]) -> dict[str, str]:
    sql = files[name].read_text(encoding="utf-8")
    dependencies = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if source in files:
            dependencies |= _load_with_dependencies(source, files)
    return dependencies | {name: sql}
