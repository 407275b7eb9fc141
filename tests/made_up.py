"""Small test tables. All data is synthetic, and much of it is deliberately malformed."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zonelake.holidays.cleaning import ARCHIVE_FIELDS
from zonelake.schemas import ORDERS_TABLE, RAW_ACCIDENT_FIELDS, SHOP_TYPES, to_ddl

_LINE_DDL = "object_key string, delivered_at timestamp_ntz, line_no bigint"
_ACCIDENT_FIELDS_DDL = to_ddl(dict.fromkeys(RAW_ACCIDENT_FIELDS, "string"))
_ORDER_DDL = to_ddl(SHOP_TYPES[ORDERS_TABLE])
SCHEMAS = {
    "raw_lines": f"{_LINE_DDL}, content binary",
    "trusted_lines": f"{_LINE_DDL}, content string",
    "accident_records": f"record_id bigint, {_ACCIDENT_FIELDS_DDL}, received_at timestamp_ntz",
    "holiday_records": to_ddl(dict.fromkeys(["source_key", *ARCHIVE_FIELDS], "string")),
    "municipalities": "codigo_municipio string, nome string, estado string",
    **{name: to_ddl(types) for name, types in SHOP_TYPES.items()},
    "order_updates": f"update_id bigint, {_ORDER_DDL}, received_at timestamp_ntz",
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
# This time does not exist in the test session time zone, where DST skips from 02:00 to 03:00.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuple or dict rows, filling omitted columns with nulls.

    ``schema`` is either a DDL string or the name of an input table.
    """
    fields = (field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    columns = {name: ARROW_TYPES[type_name] for name, type_name in fields}
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def table(spark, schema, rows):
    """Return the result of :func:`make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_zone_file(zone_root, key, *lines, encoding="utf-8"):
    """Write a text file under a zone's root directory and return its path."""
    path = Path(zone_root, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    return path


def write_parquet_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_data_dir(data_dir, tables):
    """Write every input table to a data directory. Tables not in ``tables`` are written empty."""
    for name in SCHEMAS:
        write_parquet_file(
            Path(data_dir, f"{name}.parquet"), name, tables.get(name, [])
        )
    return str(data_dir)


def make_delivery_rows(key, delivered_at, *lines, encoding="utf-8"):
    """Build the rows of one raw delivery. Line numbers only define order, so they have gaps."""
    encoded = [
        line.encode(encoding) if isinstance(line, str) else line for line in lines
    ]
    return [
        (key, delivered_at, 10 * index - 5, line) for index, line in enumerate(encoded)
    ]


def accidents(*rows):
    """Build accident records from dicts of the relevant fields, with record IDs starting at 1."""
    defaults = {"received_at": datetime(2025, 1, 1)}
    return [
        {"record_id": record_id, **defaults, **row}
        for record_id, row in enumerate(rows, 1)
    ]


def edge_case_tables():
    """Return all nine input tables, populated with edge-case values."""
    rng = random.Random(7)
    return {
        "raw_lines": _edge_case_raw_lines(),
        "trusted_lines": _edge_case_trusted_lines(),
        "accident_records": _edge_case_accidents(rng),
        "holiday_records": _edge_case_holidays(rng),
        "municipalities": [
            ("1000001", "São Brás", "SP"),
            (" 1000001", "Outra", "rj "),
            ("1000002", " são brás", "SP"),
            ("1000003", "Sao Bras", "RJ"),
            ("1000004", "", " "),
        ],
        **_edge_case_shop_tables(rng),
    }


def _edge_case_raw_lines():
    early = datetime(2024, 6, 1)
    late = datetime(2025, 6, 1, 0, 0, 0, 250)
    header = "id;data_inversa;uf;causa_acidente"
    failure_line = "1;3/4/2024;SP;Falhas mecânicas"
    return [
        *make_delivery_rows(
            "analise/a/b/raw_datatran_quotes.csv",
            DST_GAP_TIMESTAMP,
            f'{BOM}"id"; Data_Inversa ;UF,;causa_acidente;uf;extra;mes;pessoas,\r',
            '2.0;2024-04-03; sp ;"FALHAS MEC; ""x"", y";RJ;e;99;2147483648,\r',
            r'3;31/02/2024;SP;a"b\;;;;-1',
            '4;;SP;"cut off',
            '5;;SP;"closed"too soon',
            '6;;SP;"";"""";NA;;;',
            '"7";1/1/0000;"NA";" "',
            f"{NBSP}8{EM_SPACE};1/1/24;\tSP\t;falhas mec\rinside",
            f" {NBSP},{NBSP}",
            ",,",
            "99999999999999999999",
            f'9;;SP;"falhas mec {"long, " * 5000}"',
        ),
        *make_delivery_rows(
            "analise/raw_datatran_latin.csv",
            early,
            NBSP,
            header,
            failure_line,
            encoding="latin-1",
        ),
        *make_delivery_rows(
            "analise/raw_datatran_mixed.csv",
            early,
            BOM + header,
            failure_line,
            b"2;;SP;caf\xe9",
        ),
        *make_delivery_rows(
            "analise/RAW_DATATRAN ç+%~*[1].CSV", early, "uf,id", "SP,1,", "RJ,2,,", "MG"
        ),
        *make_delivery_rows(
            "analise/raw_datatran_bad_header.csv", early, 'id;"uf', "1;SP", '"2'
        ),
        *make_delivery_rows(
            "analise/raw_datatran_mark_only.csv", early, BOM, "uf", "SP", "null"
        ),
        *make_delivery_rows(
            "analise/raw_raw_datatran_emptied.csv",
            early,
            header,
            failure_line,
            failure_line,
        ),
        *make_delivery_rows("analise/again/raw_raw_datatran_emptied.csv", late, ""),
        *make_delivery_rows(
            "analise/x/raw_datatran_tie.csv", late, header, failure_line
        ),
        *make_delivery_rows(
            "analise/y/raw_datatran_tie.csv", late, header, failure_line, "2;;RJ;"
        ),
        *make_delivery_rows("analise/datatran/feriado.csv", late, header, failure_line),
        *make_delivery_rows(
            "analise/feriados/2024.csv",
            early,
            "1/5/2024,Dia do Ofício,MUNICIPAL,,sp,1.0",
        ),
        *make_delivery_rows(
            "analise/nacional/feriado_a.csv", early, "1/1/2024,Ano Novo,NACIONAL,,RJ,7"
        ),
        *make_delivery_rows(
            "analise/feriado_a.csv", late, "1/1/2025,Ano Novo,MUNICIPAL,,RJ,7"
        ),
        *make_delivery_rows(
            "analise/raw_feriado_nacional.csv",
            early,
            '01/01/2024,Dia da Paz,NACIONAL,"a ""b"", c;",,',
            "2024-02-30, dia DE  ,NACIONAL,nan,SP,1",
            ",,,,,",
            "#1,Dia dos Pais,NACIONAL, spaced \r\r",
            "1,2,3,4,5,6,7",
        ),
        *make_delivery_rows(
            "analise/raw_Feriado_Estadual.csv", late, '9/7/2024;"Dia d Luta, 1";;;SP;5,'
        ),
        *make_delivery_rows(
            "analise/raw_feriado_facultativo.csv",
            early,
            "12/02/2024,Folia,FACULTATIVO,,,",
            "13/02/2024,Dia de São Brás,FACULTATIVO,, sp,1000001.0",
            encoding="latin-1",
        ),
        *make_delivery_rows("analise/raw_feriado_municipal.csv", early, "", " "),
        *make_delivery_rows("analise/raw_tolls.csv", early, "a,b"),
        *make_delivery_rows("analise/raw_datatran.txt", early, header),
        *make_delivery_rows("Analise/raw_datatran.csv", early, header, failure_line),
    ]


def _edge_case_trusted_lines():
    early = datetime(2024, 6, 1)
    late = datetime(2025, 6, 1)
    header = "ID,DATA,ESTADO,MUNICIPIO,CAUSA_ACIDENTE,MES"
    failure_line = '1.0,2021-01-03, sp,Itu ,"Falhas mecânicas, ""freio""",7.0'
    rows = [
        *make_delivery_rows(
            "trusted/datatran_a.csv",
            DST_GAP_TIMESTAMP,
            f"{BOM}{header}\r",
            failure_line,
            failure_line,
            "x,soon,SP,nan,falhas mec,",
            "2,,SP,,falhas  mec",
            "3,,SP,,falhas mec,1,",
            '4,,SP,"cut,falhas mec',
        ),
        *make_delivery_rows(
            "trusted/old/datatran_a.csv", early, "", header, failure_line
        ),
        *make_delivery_rows("trusted/datatran_b.csv", early, header, failure_line),
        *make_delivery_rows("trusted/datatran_b.csv", late, header),
        *make_delivery_rows(
            "trusted/DATATRAN é.CSV", late, f"CIDADE,{header}", f"Jaú,{failure_line}"
        ),
        *make_delivery_rows(
            "trusted/datatran_stateless.csv", late, "CAUSA_ACIDENTE", "falhas mec"
        ),
        *make_delivery_rows(
            "trusted/feriado_nacional.csv",
            early,
            "DATA,DIA",
            "1/1/2021, ",
            "soon,NA",
            ",",
        ),
        *make_delivery_rows(
            "trusted/feriado_municipal.csv",
            early,
            "CODIGO_MUNICIPIO,ESTADO,DATA",
            f"1.0.0,SP{NBSP}, 2021-05-01 ",
            "2,,1/1/2021",
            " 3 ,RJ",
        ),
        *make_delivery_rows(
            "trusted/feriado_escolar.csv", early, "DATA,ESTADO", "2/2/2021,SP"
        ),
        *make_delivery_rows("trusted/feriado_estadual.csv", early, '"DATA', "2/2/2021"),
        *make_delivery_rows("trusted/tolls.csv", early, "A,A,", "-1,2.5", "3,4"),
        *make_delivery_rows("drafts/datatran.csv", early, header, failure_line),
    ]
    return [(*metadata, content.decode()) for *metadata, content in rows]


def _edge_case_dates():
    days = [datetime(2023, 12, 20) + timedelta(days=n) for n in range(0, 60, 2)]
    formatted = [
        day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", " %Y-%m-%d\t")
    ]
    return [*formatted, "1/1/2024", "31/02/2024", "2024-1-1", "1/1/24", "", None]


def _edge_case_accidents(rng):
    counts = [
        "0",
        "0",
        "1",
        "2.0",
        " 1 ",
        "-1",
        "1.5",
        "dois",
        "2147483647",
        "2147483648",
        None,
    ]
    choices = {
        "id": [
            *map(str, range(40)),
            " 7.0",
            "007",
            "+7",
            "9223372036854775808",
            "",
            None,
        ],
        "data_inversa": _edge_case_dates() + ["31/12/2023", "2024-01-01"] * 30,
        "horario": [
            "23:55:00",
            "00:05:00",
            "00:05:01",
            " 12:00:00",
            "24:00:00",
            "1:00:00",
            None,
        ],
        "uf": ["SP", "SP", " sp", f"SP{NBSP}", "RJ", "São", "", None],
        "br": ["116", "116 ", "0116", None],
        "km": ["0", "0,5", "0.51", "-0.1", "10", "9,999", "10.5", "1e1", ",5", None],
        "municipio": ["São Brás", "SÃO BRÁS ", "Sao Bras", "Outra", " ", None],
        "causa_acidente": [
            "Falhas mecânicas",
            "FALHAS MEC",
            "Falha mec",
            "Chuva",
            " ",
            None,
        ],
        "condicao_metereologica": ["Sol", " SOL", None],
        "tipo_acidente": ["Fogo", 'a "b",\nc', EM_SPACE, None],
        "latitude": [
            "-0,01",
            "-0.001",
            "0.01",
            "0,029",
            "0",
            "90",
            "-90",
            "90.01",
            "-23,29",
            None,
        ],
        "longitude": ["-0,01", "0.005", "0,02", "0", "180", "-180", "181", "x"],
        **dict.fromkeys(["pessoas", "mortos", "feridos"], counts),
        **dict.fromkeys(["ilesos", "ignorados", "veiculos"], ["0", "0", "1", None]),
        "received_at": [
            datetime(2025, 12, 31),
            datetime(2026, 1, 1),
            DST_GAP_TIMESTAMP,
        ],
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(900)
    ]
    return accidents(*rows, *rows[:100])


def _edge_case_holidays(rng):
    choices = (
        [
            "a/Feriado_NACIONAL.csv",
            "a/estadual.csv",
            "a/municipal ç*.csv",
            "",
            "ç" * 300,
        ],
        _edge_case_dates(),
        [
            "Dia de Folia",
            f" DIA DA{NBSP}Folia ",
            "Dia dos Pais",
            "Dia de ",
            "Dia de",
            "",
            None,
        ],
        [
            "NACIONAL",
            " estadual",
            "ESTADUAL",
            "MUNICIPAL",
            "municipal ",
            "FACULTATIVO",
            "",
            None,
        ],
        [
            'a "b", c',
            "two\nlines",
            "cr\r\nlf\r",
            "back\\",
            '\\"',
            " padded ",
            "#",
            "NA",
            "",
            None,
        ],
        ["SP", " sp", "RJ", "", None],
        ["1000001", "1000001.0", " 1000002.0 ", "1000003", "100", ".0", "", None],
    )
    rows = [tuple(rng.choice(values) for values in choices) for _ in range(120)]
    return [
        *rows,
        *rows[:10],
        ("a/nothing.csv",),
        ("a/nothing.csv",),
        ("a/blank.csv", None, ""),
    ]


def _edge_case_shop_tables(rng):
    def make_order_fields():
        price = rng.choice(
            ["0", "-5.01", "10.10", "10.10", "9999999999999999.99", None]
        )
        day = datetime(2023, 11, 1) + timedelta(
            days=rng.choice([0, 29, 30, 61, 426, 760, 1030])
        )
        timestamps = [
            day,
            day,
            day - timedelta(microseconds=1),
            DST_GAP_TIMESTAMP,
            None,
        ]
        status = rng.choice(
            ["FINALIZADO", "FINALIZADO", "finalizado", "CANCELADO", "ABERTO", None]
        )
        active = rng.choice([1, 1, 1, 0, 2, None])
        return price and Decimal(price), status, active, rng.choice(timestamps)

    order_ids = [*range(-2, 60), 2**62]
    updates = [
        (
            n,
            rng.choice([1, rng.randrange(-5, 70)]),
            *make_order_fields(),
            DST_GAP_TIMESTAMP,
        )
        for n in range(300)
    ]
    items = [
        (
            rng.choice([*order_ids[5:], 99, None]),
            rng.choice([1, 1, 2, 3, 4, 5, 6, 999, None]),
        )
        for _ in range(250)
    ]
    # Add three very large orders that only partially overlap in their products.
    items += [
        (order, product)
        for order in range(3)
        for product in range(70 * order, 70 * order + 144)
    ]
    return {
        "ordem_de_servicos": [
            (order_id, *make_order_fields()) for order_id in order_ids
        ],
        "order_updates": updates + updates[:20],
        "produtos": [
            (n, rng.choice(["Filtro", "Filtro", " Óleo ", None])) for n in range(1, 300)
        ],
        "itens_produtos": [
            (item_id, *item, rng.choice([1, 2, 5, 0, -3, None]))
            for item_id, item in enumerate(items)
        ],
    }
