"""Dataset schemas. Data columns keep their Portuguese names."""

# The fields of a raw accident report, in their usual order.
RAW_ACCIDENT_FIELDS = (
    "id",
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "br",
    "km",
    "municipio",
    "causa_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
    "latitude",
    "longitude",
    "regional",
    "delegacia",
    "uop",
)

# Raw accident columns that are renamed in the trusted zone.
ACCIDENT_RENAMES = {"DATA_INVERSA": "DATA", "UF": "ESTADO", "MUNICIPIO": "CIDADE"}

# Raw accident columns that are dropped in the trusted zone.
UNUSED_ACCIDENT_COLUMNS = (
    "BR",
    "KM",
    "LATITUDE",
    "LONGITUDE",
    "DELEGACIA",
    "UOP",
    "USO_SOLO",
    "FERIDOS_LEVES",
    "FERIDOS_GRAVES",
    "IGNORADOS",
)

# Accident schema in the trusted and client zones.
ACCIDENT_TYPES = {
    "ID": "bigint",
    "DATA": "date",
    "DIA_SEMANA": "string",
    "HORARIO": "string",
    "ESTADO": "string",
    "CIDADE": "string",
    "CAUSA_ACIDENTE": "string",
    "TIPO_ACIDENTE": "string",
    "CLASSIFICACAO_ACIDENTE": "string",
    "FASE_DIA": "string",
    "SENTIDO_VIA": "string",
    "CONDICAO_METEREOLOGICA": "string",
    "TIPO_PISTA": "string",
    "TRACADO_VIA": "string",
    "PESSOAS": "int",
    "MORTOS": "int",
    "ILESOS": "int",
    "FERIDOS": "int",
    "VEICULOS": "int",
    "REGIONAL": "string",
    "MES": "int",
}
ACCIDENT_COLUMNS = tuple(ACCIDENT_TYPES)

# Holiday columns by position. National files have the first four, state files the first five.
HOLIDAY_COLUMNS = ("DATA", "DIA", "TIPO", "DESCRICAO", "ESTADO", "CODIGO_MUNICIPIO")
HOLIDAY_TYPES = dict.fromkeys(HOLIDAY_COLUMNS, "string")
CLIENT_HOLIDAY_TYPES = {**HOLIDAY_TYPES, "DATA": "date", "MES": "int"}

ORDERS_TABLE = "ordem_de_servicos"
ITEMS_TABLE = "itens_produtos"
PRODUCTS_TABLE = "produtos"

# Shop table schemas. The first column of each is its primary key.
SHOP_TYPES = {
    ORDERS_TABLE: {
        "id_ordem_servico": "bigint",
        "valor_total": "decimal(18,2)",
        "status": "string",
        "ativo": "int",
        "data_atualizacao": "timestamp_ntz",
    },
    ITEMS_TABLE: {
        "id_item": "bigint",
        "fk_ordem_servico": "bigint",
        "fk_produto": "bigint",
        "quantidade": "bigint",
    },
    PRODUCTS_TABLE: {"id_produto": "bigint", "nome": "string"},
}

# A line table stores delivered files as one row per line. The object key and delivery time
# identify a delivery.
DELIVERY_KEY = ("object_key", "delivered_at")
LINE_TYPES = {
    "object_key": "string",
    "delivered_at": "timestamp_ntz",
    "line_no": "bigint",
    "content": "binary",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
