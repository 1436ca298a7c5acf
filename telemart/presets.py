"""Preset rules and seed rows for the Brazilian telecom subscription warehouse.

Every operator in the library takes its rules as arguments; the values here are the
defaults used for the public mobile (SMP) and fixed-broadband (SCM) access datasets.
"""

from __future__ import annotations

# Default inclusive year window of the loads.
DEFAULT_YEARS = (2020, 2025)

# Earliest year that member-name pruning looks for: a member naming only years in
# [EARLIEST_NAMED_YEAR, start) is skipped.
EARLIEST_NAMED_YEAR = 2005

# Cell values that mean "missing" in the CSV members (the pandas default NA tokens).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Company-name rules, in priority order: the first token found as a substring of the
# upper-cased name gives the operator; no match (or NULL) gives OTHER_OPERATOR.
OPERATOR_RULES = (
    ("CLARO", "Claro"),
    ("TELEFONICA", "Vivo"),
    ("TELEFÔNICA", "Vivo"),
    ("VIVO", "Vivo"),
    ("TIM", "TIM"),
    ("OI", "Oi"),
    ("SKY", "SKY"),
)
OTHER_OPERATOR = "Outras"

# Operator dimension seed: id, name, economic group, operator type.
OPERATOR_SEED = (
    (1, "Claro", "América Móvil", "MNO"),
    (2, "Vivo", "Telefónica", "MNO"),
    (3, "TIM", "Telecom Italia", "MNO"),
    (4, "Oi", "Oi S.A.", "MNO"),
    (5, "SKY", "AT&T / DirecTV", "MNO"),
    (6, "Outras", None, "Outra"),
)
OPERATOR_TYPES = ("MNO", "MVNO", "ISP", "Outra")

# Macro-region seed: id, name.
REGION_SEED = (
    (1, "Norte"),
    (2, "Nordeste"),
    (3, "Centro-Oeste"),
    (4, "Sudeste"),
    (5, "Sul"),
)

# State seed in insertion order (ids 1..27): abbreviation, name, region id.
STATE_SEED = (
    ("AC", "Acre", 1), ("AM", "Amazonas", 1), ("AP", "Amapá", 1), ("PA", "Pará", 1),
    ("RO", "Rondônia", 1), ("RR", "Roraima", 1), ("TO", "Tocantins", 1),
    ("AL", "Alagoas", 2), ("BA", "Bahia", 2), ("CE", "Ceará", 2), ("MA", "Maranhão", 2),
    ("PB", "Paraíba", 2), ("PE", "Pernambuco", 2), ("PI", "Piauí", 2),
    ("RN", "Rio Grande do Norte", 2), ("SE", "Sergipe", 2),
    ("DF", "Distrito Federal", 3), ("GO", "Goiás", 3),
    ("MS", "Mato Grosso do Sul", 3), ("MT", "Mato Grosso", 3),
    ("ES", "Espírito Santo", 4), ("MG", "Minas Gerais", 4),
    ("RJ", "Rio de Janeiro", 4), ("SP", "São Paulo", 4),
    ("PR", "Paraná", 5), ("RS", "Rio Grande do Sul", 5), ("SC", "Santa Catarina", 5),
)

# Municipality codes flagged as state capitals (kept as published, including the two
# codes with state prefix 29 and none with prefix 27).
CAPITAL_CODES = (
    3550308, 3304557, 3106200, 2927408, 2304400, 1302603, 4106902, 2611606, 5300108,
    4314902, 1501402, 2800308, 5208707, 2111300, 3205309, 4205407, 1200401, 1600303,
    2900702, 2408102, 2211001, 1721000, 1100205, 1400100, 5002704, 5103403, 2507507,
)

# Header aliases per canonical column, in precedence order (normalised header names).
# When a member carries two aliases of one canonical column, the first non-NULL value
# in this order wins.
MOBILE_ALIASES = {
    "ano": ("ano",),
    "mes": ("mês", "mes"),
    "cod_ibge": ("código_ibge_município", "codigo_ibge_municipio", "cod_municipio_ibge"),
    "empresa": ("empresa",),
    "geracao": ("tecnologia_geração", "tecnologia_geracao"),
    "cobranca": ("modalidade_de_cobrança", "modalidade_de_cobranca"),
    "acessos": ("acessos",),
}
BROADBAND_ALIASES = {
    "ano": ("ano",),
    "mes": ("mes",),
    "cod_ibge": ("cod_municipio_ibge", "codigo_municipio_ibge"),
    "empresa": ("empresa", "prestadora"),
    "tecnologia": ("tecnologia", "meio_acesso"),
    "velocidade": ("velocidade", "faixa_velocidade"),
    "acessos": ("acessos", "quantidade"),
}

# Canonical name given to month columns ("YYYY-MM") of wide members.
PERIOD = "period"

# Bucket rules: column -> substrings of the upper-cased label that route the count there.
GENERATION_RULES = {
    "acessos_2g": ("2G",),
    "acessos_3g": ("3G",),
    "acessos_4g": ("4G",),
    "acessos_5g": ("5G",),
}
BILLING_RULES = {
    "acessos_prepago": ("PRÉ", "PRE"),
    "acessos_pospago": ("PÓS", "POS"),
}
MEDIUM_RULES = {
    "acessos_fibra": ("FIBRA", "FTT"),
    "acessos_cabo": ("CABO", "HFC"),
    "acessos_xdsl": ("DSL",),
    "acessos_radio": ("RÁDIO", "RADIO", "WI-FI", "WIMAX"),
    "acessos_satelite": ("SATÉL", "SATEL"),
}

# Service labels and the archive-name fragments that identify them.
MOBILE = "movel"
BROADBAND = "banda_larga"
SERVICE_MARKERS = ((MOBILE, "movel"), (BROADBAND, "banda_larga"))

# Column-length limits of the warehouse (characters).
MAX_MUNICIPALITY_NAME = 100
MAX_SPEED_LABEL = 20
MAX_TECHNOLOGY_LABEL = 30

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
