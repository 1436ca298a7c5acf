"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

The statements read the landed tables registered as views under their own names
(``localities``, ``archive_members``, ``mobile_lines``, ``broadband_lines``). They are an
independent, row-at-a-time statement of the same rules: header lookup by name,
quote-aware field splitting, lenient and exact number parsing, the member-name rule,
first row per key and the report formulas. Percentages use the same exact rounding
(half away from zero) in integer arithmetic. Ids and load times are left out.
"""

from __future__ import annotations

from telemart import presets

START, END = presets.DEFAULT_YEARS

_NULLS = ", ".join("'" + t.replace("'", "''") + "'" for t in presets.NULL_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _dec(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{_NUMBER}') THEN TRY_CAST(trim({x}) AS DECIMAL(38,10)) END)"


def lenient(x: str) -> str:
    return f"TRY_CAST(trunc({_dec(x)}) AS BIGINT)"


def exact(x: str) -> str:
    d = _dec(x)
    return f"(CASE WHEN {d} = trunc({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def fields(line: str) -> str:
    """Quote-aware split of a ';' line: ';' inside quotes is protected, then restored."""
    protected = (
        f"array_to_string(list_transform(string_split({line}, '\"'), "
        "lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ';', chr(1)) ELSE s END), '\"')"
    )
    unquote = (
        "replace(CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END, chr(1), ';')"
    )
    return (
        f"list_transform(list_transform(string_split({protected}, ';'), lambda f: {unquote}), "
        f"lambda v: CASE WHEN v IN ({_NULLS}) THEN NULL ELSE v END)"
    )


def raw_width(line: str) -> str:
    protected = (
        f"array_to_string(list_transform(string_split({line}, '\"'), "
        "lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ';', chr(1)) ELSE s END), '\"')"
    )
    return f"len(string_split({protected}, ';'))"


def _any_year(col: str, years) -> str:
    return "(" + " OR ".join(f"contains({col}, '{y}')" for y in years) + ")"


def read_rule(service: str, start: int = START, end: int = END) -> str:
    ok = "lower(member) LIKE '%.csv'"
    if service == presets.MOBILE:
        ok += " AND contains(lower(member), '_colunas')"
    inside = _any_year("member", range(start, end + 1))
    before = _any_year("member", range(presets.EARLIEST_NAMED_YEAR, start))
    return f"({ok} AND NOT (NOT {inside} AND {before}))"


def _pos(col: str, aliases) -> str:
    return ", ".join(f"list_position({col}, '{a}')" for a in aliases)


def _pick(aliases) -> str:
    return "coalesce(" + ", ".join(f"fields[list_position(header, '{a}')]" for a in aliases) + ")"


def _has(aliases) -> str:
    return "(" + " OR ".join(f"list_position(header, '{a}') IS NOT NULL" for a in aliases) + ")"


def layouts_cte(service: str, table: str, name: str, start: int = START, end: int = END) -> str:
    aliases = presets.MOBILE_ALIASES if service == presets.MOBILE else presets.BROADBAND_ALIASES
    return f"""
{name}_head AS (
  SELECT archive, CAST(member_idx AS INTEGER) AS member_idx, member,
         list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ';'),
                        lambda x: replace(lower(trim(x)), ' ', '_')) AS header
  FROM {table} WHERE line_no = 0 AND lower(member) LIKE '%.csv'
),
{name}_width AS (
  SELECT archive, CAST(member_idx AS INTEGER) AS member_idx, max({raw_width('line')}) AS max_fields,
         count(*) AS data_lines
  FROM {table} WHERE line_no >= 1 AND lower(member) LIKE '%.csv' GROUP BY ALL
),
{name}_lay AS (
  SELECT h.*, coalesce(w.max_fields, 0) AS max_fields, coalesce(w.data_lines, 0) AS data_lines,
         len(h.header) AS n_header, {read_rule(service, start, end)} AS read,
         {_has(aliases['cod_ibge'])} AS has_code,
         CASE WHEN coalesce(w.max_fields, 0) > len(h.header) THEN 'excess_fields'
              WHEN NOT {_has(aliases['cod_ibge'])} THEN 'no_code_column' END AS failure
  FROM {name}_head h LEFT JOIN {name}_width w USING (archive, member_idx)
)"""


def _operator(col: str) -> str:
    whens = " ".join(f"WHEN contains(upper({col}), '{t}') THEN '{o}'" for t, o in presets.OPERATOR_RULES)
    return f"(CASE {whens} ELSE '{presets.OTHER_OPERATOR}' END)"


def _contains_any(col: str, tokens) -> str:
    return "(" + " OR ".join(f"contains(upper({col}), '{t}')" for t in tokens) + ")"


def _title(col: str) -> str:
    runs = f"regexp_extract_all(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '(\\p{{L}}+|\\P{{L}}+)')"
    return (
        f"(CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform({runs}, lambda r: "
        "CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(left(r, 1)) || lower(substr(r, 2)) ELSE r END), '') END)"
    )


def mobile_staged_ctes(start: int = START, end: int = END) -> str:
    a = presets.MOBILE_ALIASES
    gen = ", ".join(
        f"CASE WHEN {_contains_any('geracao', t)} THEN acessos_total END AS {c}"
        for c, t in presets.GENERATION_RULES.items()
    )
    bill = ", ".join(
        f"CASE WHEN {_contains_any('cobranca', t)} THEN acessos_total END AS {c}"
        for c, t in presets.BILLING_RULES.items()
    )
    return layouts_cte(presets.MOBILE, "mobile_lines", "m", start, end) + f""",
m_data AS (
  SELECT l.archive, CAST(l.member_idx AS INTEGER) AS member_idx, l.line_no, y.member, y.header,
         {fields('l.line')} AS fields,
         list_filter(range(1, y.n_header + 1),
                     lambda i: regexp_matches(y.header[i], '^[0-9]{{4}}-') AND length(y.header[i]) = 7) AS periods
  FROM mobile_lines l JOIN m_lay y ON l.archive = y.archive AND CAST(l.member_idx AS INTEGER) = y.member_idx
  WHERE l.line_no >= 1 AND y.read AND y.failure IS NULL
),
m_slots AS (
  SELECT *, unnest(CASE WHEN len(periods) > 0 THEN periods ELSE [0] END) AS pidx FROM m_data
),
m_typed AS (
  SELECT archive, member_idx, line_no, CAST(pidx AS INTEGER) AS period_pos,
    CAST(CASE WHEN pidx > 0 THEN {lenient('substr(header[pidx], 1, 4)')}
         ELSE coalesce({lenient(_pick(a['ano']))}, {start}) END AS INTEGER) AS ano,
    CASE WHEN pidx > 0 THEN {exact('substr(header[pidx], 6, 2)')}
         WHEN NOT {_has(a['mes'])} THEN 1 ELSE {exact(_pick(a['mes']))} END AS mes,
    {exact(_pick(a['cod_ibge']))} AS cod_ibge,
    {_pick(a['empresa'])} AS empresa, {_pick(a['geracao'])} AS geracao, {_pick(a['cobranca'])} AS cobranca,
    coalesce({lenient("CASE WHEN pidx > 0 THEN fields[pidx] ELSE " + _pick(a['acessos']) + " END")}, 0) AS acessos_total,
    member
  FROM m_slots
),
mobile_staged AS (
  SELECT archive, member_idx, line_no, period_pos, ano, mes, cod_ibge, {_operator('empresa')} AS operator,
         acessos_total, {bill}, {gen}, member
  FROM m_typed
  WHERE ano BETWEEN {start} AND {end} AND cod_ibge IS NOT NULL AND mes IS NOT NULL
)"""


def broadband_staged_ctes(start: int = START, end: int = END) -> str:
    a = presets.BROADBAND_ALIASES
    media = ", ".join(
        f"CASE WHEN NOT has_tech THEN NULL WHEN coalesce({_contains_any('tecnologia_raw', t)}, false) "
        f"THEN acessos_total ELSE 0 END AS {c}"
        for c, t in presets.MEDIUM_RULES.items()
    )
    return layouts_cte(presets.BROADBAND, "broadband_lines", "b", start, end) + f""",
b_data AS (
  SELECT l.archive, CAST(l.member_idx AS INTEGER) AS member_idx, l.line_no, y.member, y.header,
         {fields('l.line')} AS fields
  FROM broadband_lines l JOIN b_lay y ON l.archive = y.archive AND CAST(l.member_idx AS INTEGER) = y.member_idx
  WHERE l.line_no >= 1 AND y.read AND y.failure IS NULL
),
b_typed AS (
  SELECT archive, member_idx, line_no, member,
    CASE WHEN {_has(a['ano'])} THEN {lenient(_pick(a['ano']))} ELSE {start} END AS ano,
    CASE WHEN {_has(a['mes'])} THEN {exact(_pick(a['mes']))} ELSE 1 END AS mes,
    {exact(_pick(a['cod_ibge']))} AS cod_ibge,
    {_pick(a['empresa'])} AS empresa,
    {_pick(a['tecnologia'])} AS tecnologia_raw, {_has(a['tecnologia'])} AS has_tech,
    {_pick(a['velocidade'])} AS velocidade_contratada,
    coalesce({lenient(_pick(a['acessos']))}, 0) AS acessos_total
  FROM b_data
),
broadband_staged AS (
  SELECT archive, member_idx, line_no, CAST(ano AS INTEGER) AS ano, mes, cod_ibge, {_operator('empresa')} AS operator,
         CASE WHEN has_tech THEN {_title('tecnologia_raw')} END AS tecnologia, velocidade_contratada,
         acessos_total, {media}, empresa, member, tecnologia_raw
  FROM b_typed
  WHERE ano BETWEEN {start} AND {end} AND mes IS NOT NULL AND cod_ibge IS NOT NULL
)"""


def _values(rows, cols) -> str:
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("'", "''") + "'"
        return str(v)

    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    return f"(VALUES {body}) AS t({cols})"


def dims_ctes() -> str:
    states = [(i + 1, s, n, r) for i, (s, n, r) in enumerate(presets.STATE_SEED)]
    ops = [(i, n, g) for i, n, g, _ in presets.OPERATOR_SEED]
    caps = ", ".join(str(c) for c in presets.CAPITAL_CODES)
    return f"""
regions AS (SELECT * FROM {_values(presets.REGION_SEED, 'id_regiao, nome_regiao')}),
states AS (SELECT * FROM {_values(states, 'id_estado, sigla_uf, nome_estado, id_regiao')}),
ops AS (SELECT * FROM {_values(ops, 'id_operadora, nome_operadora, grupo_economico')}),
feed AS (
  SELECT id AS cod_ibge, nome AS nome_municipio,
         coalesce(microrregiao.mesorregiao.uf.sigla, regiao_imediata.regiao_intermediaria.uf.sigla) AS sigla_uf,
         id IN ({caps}) AS capital
  FROM localities
),
dim_m AS (
  SELECT DISTINCT CAST(cod_ibge AS INTEGER) AS cod_ibge, nome_municipio, sigla_uf, capital FROM feed
  WHERE sigla_uf IS NOT NULL AND length(nome_municipio) <= {presets.MAX_MUNICIPALITY_NAME}
    AND sigla_uf IN (SELECT sigla_uf FROM states)
),
geo AS (
  SELECT m.cod_ibge, m.nome_municipio, m.capital, m.sigla_uf, e.nome_estado, r.nome_regiao
  FROM dim_m m JOIN states e USING (sigla_uf) JOIN regions r USING (id_regiao)
)"""


_INT = "BETWEEN -2147483648 AND 2147483647"


def mobile_fact_ctes(start: int = START, end: int = END, summed: bool = False) -> str:
    if summed:
        fact = f"""
m_sum AS (
  SELECT data_referencia, id_operadora, cod_ibge, any_value(ano) AS ano, any_value(mes) AS mes,
         CAST(sum(acessos_total) AS BIGINT) AS acessos_total,
         CAST(sum(acessos_prepago) AS BIGINT) AS acessos_prepago, CAST(sum(acessos_pospago) AS BIGINT) AS acessos_pospago,
         CAST(sum(acessos_2g) AS BIGINT) AS acessos_2g, CAST(sum(acessos_3g) AS BIGINT) AS acessos_3g,
         CAST(sum(acessos_4g) AS BIGINT) AS acessos_4g, CAST(sum(acessos_5g) AS BIGINT) AS acessos_5g,
         arg_min(member, (archive, member_idx, line_no, period_pos)) AS fonte_arquivo
  FROM m_valid GROUP BY data_referencia, id_operadora, cod_ibge
),
fato_movel AS (
  SELECT * FROM m_sum WHERE acessos_total {_INT}
    AND coalesce(acessos_prepago, 0) {_INT} AND coalesce(acessos_pospago, 0) {_INT}
    AND coalesce(acessos_2g, 0) {_INT} AND coalesce(acessos_3g, 0) {_INT}
    AND coalesce(acessos_4g, 0) {_INT} AND coalesce(acessos_5g, 0) {_INT}
)"""
    else:
        fact = """
fato_movel AS (
  SELECT *, member AS fonte_arquivo FROM m_valid
  QUALIFY row_number() OVER (PARTITION BY data_referencia, id_operadora, cod_ibge
                             ORDER BY archive, member_idx, line_no, period_pos) = 1
)"""
    return "WITH " + dims_ctes() + "," + mobile_staged_ctes(start, end) + f""",
m_valid AS (
  SELECT s.*, make_date(ano, CAST(mes AS INTEGER), 1) AS data_referencia, o.id_operadora
  FROM mobile_staged s JOIN ops o ON s.operator = o.nome_operadora
  WHERE mes BETWEEN 1 AND 12 AND cod_ibge IN (SELECT cod_ibge FROM dim_m) AND acessos_total {_INT}
),""" + fact


def broadband_fact_ctes(null_safe: bool = False) -> str:
    keep = (
        "row_number() OVER (PARTITION BY data_referencia, id_operadora, cod_ibge, velocidade_contratada, "
        "tecnologia ORDER BY archive, member_idx) = 1"
    )
    if not null_safe:
        keep = f"velocidade_contratada IS NULL OR tecnologia IS NULL OR {keep}"
    return "WITH " + dims_ctes() + "," + broadband_staged_ctes() + f""",
b_grain AS (
  SELECT archive, member_idx, CASE WHEN mes BETWEEN 1 AND 12 THEN make_date(ano, CAST(mes AS INTEGER), 1) END AS data_referencia,
         ano, mes, operator, cod_ibge, tecnologia, velocidade_contratada,
         CAST(sum(acessos_total) AS BIGINT) AS acessos_total, CAST(sum(acessos_fibra) AS BIGINT) AS acessos_fibra,
         CAST(sum(acessos_cabo) AS BIGINT) AS acessos_cabo, CAST(sum(acessos_xdsl) AS BIGINT) AS acessos_xdsl,
         CAST(sum(acessos_radio) AS BIGINT) AS acessos_radio, CAST(sum(acessos_satelite) AS BIGINT) AS acessos_satelite,
         count(*) AS rows
  FROM broadband_staged
  GROUP BY archive, member_idx, data_referencia, ano, mes, operator, cod_ibge, tecnologia, velocidade_contratada
),
b_valid AS (
  SELECT g.*, o.id_operadora FROM b_grain g JOIN ops o ON g.operator = o.nome_operadora
  WHERE mes BETWEEN 1 AND 12 AND cod_ibge IN (SELECT cod_ibge FROM dim_m)
    AND coalesce(length(velocidade_contratada), 0) <= {presets.MAX_SPEED_LABEL}
    AND coalesce(length(tecnologia), 0) <= {presets.MAX_TECHNOLOGY_LABEL}
    AND acessos_total {_INT} AND coalesce(acessos_fibra, 0) {_INT} AND coalesce(acessos_cabo, 0) {_INT}
    AND coalesce(acessos_xdsl, 0) {_INT} AND coalesce(acessos_radio, 0) {_INT} AND coalesce(acessos_satelite, 0) {_INT}
),
fato_bl AS (SELECT *, archive AS fonte_arquivo FROM b_valid QUALIFY {keep})"""


def pct(num: str, den: str) -> str:
    """Exact num*100/den rounded half away from zero to 2 places; NULL for a 0 denominator."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    k = f"((20000 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(CAST(sign({n}) * sign({d}) * {k} AS DOUBLE) / 100 AS DECIMAL(38,2)) END)"
    )


MOBILE_FACT_SELECT = (
    "CAST(ano AS SMALLINT) AS ano, CAST(mes AS SMALLINT) AS mes, data_referencia, "
    "CAST(id_operadora AS SMALLINT) AS id_operadora, CAST(cod_ibge AS INTEGER) AS cod_ibge, "
    "CAST(acessos_total AS INTEGER) AS acessos_total, CAST(acessos_prepago AS INTEGER) AS acessos_prepago, "
    "CAST(acessos_pospago AS INTEGER) AS acessos_pospago, CAST(acessos_2g AS INTEGER) AS acessos_2g, "
    "CAST(acessos_3g AS INTEGER) AS acessos_3g, CAST(acessos_4g AS INTEGER) AS acessos_4g, "
    "CAST(acessos_5g AS INTEGER) AS acessos_5g, fonte_arquivo"
)
BROADBAND_FACT_SELECT = (
    "CAST(ano AS SMALLINT) AS ano, CAST(mes AS SMALLINT) AS mes, data_referencia, "
    "CAST(id_operadora AS SMALLINT) AS id_operadora, CAST(cod_ibge AS INTEGER) AS cod_ibge, "
    "CAST(acessos_total AS INTEGER) AS acessos_total, velocidade_contratada, tecnologia, "
    "CAST(acessos_fibra AS INTEGER) AS acessos_fibra, CAST(acessos_cabo AS INTEGER) AS acessos_cabo, "
    "CAST(acessos_xdsl AS INTEGER) AS acessos_xdsl, CAST(acessos_radio AS INTEGER) AS acessos_radio, "
    "CAST(acessos_satelite AS INTEGER) AS acessos_satelite, fonte_arquivo"
)


def _market_share(facts: str) -> str:
    return f"""
SELECT f.data_referencia, CAST(f.ano AS SMALLINT) AS ano, CAST(f.mes AS SMALLINT) AS mes, g.sigla_uf, g.nome_estado,
       g.nome_regiao, o.nome_operadora, o.grupo_economico,
       CAST(sum(f.acessos_total) AS BIGINT) AS acessos,
       CAST(sum(sum(f.acessos_total)) OVER (PARTITION BY f.data_referencia, g.sigla_uf) AS BIGINT) AS total_uf,
       {pct('sum(f.acessos_total)', 'sum(sum(f.acessos_total)) OVER (PARTITION BY f.data_referencia, g.sigla_uf)')} AS market_share_pct
FROM {facts} f JOIN geo g USING (cod_ibge) JOIN ops o USING (id_operadora)
GROUP BY f.data_referencia, f.ano, f.mes, g.sigla_uf, g.nome_estado, g.nome_regiao, o.nome_operadora, o.grupo_economico"""


def _penetration(null_as_zero: bool) -> str:
    num = (
        "coalesce(sum(f.acessos_4g), 0) + coalesce(sum(f.acessos_5g), 0)"
        if null_as_zero else "sum(f.acessos_4g) + sum(f.acessos_5g)"
    )
    return mobile_fact_ctes() + f"""
SELECT g.cod_ibge, g.nome_municipio, g.sigla_uf, g.nome_estado, g.nome_regiao, f.data_referencia,
       CAST(sum(f.acessos_total) AS BIGINT) AS acessos_total, CAST(sum(f.acessos_4g) AS BIGINT) AS acessos_4g,
       CAST(sum(f.acessos_5g) AS BIGINT) AS acessos_5g, {pct(num, 'sum(f.acessos_total)')} AS pct_4g5g
FROM fato_movel f JOIN geo g USING (cod_ibge)
WHERE f.data_referencia = (SELECT max(data_referencia) FROM fato_movel)
GROUP BY ALL"""


MEMBER_MANIFEST = f"""
SELECT archive, CAST(member_idx AS INTEGER) AS member_idx, member,
       CASE WHEN contains(archive, 'movel') THEN 'movel' WHEN contains(archive, 'banda_larga') THEN 'banda_larga' END AS service,
       CASE WHEN contains(archive, 'movel') THEN {read_rule(presets.MOBILE)} ELSE {read_rule(presets.BROADBAND)} END AS read
FROM archive_members"""

MUNICIPALITY_FEED_FLATTEN = "WITH " + dims_ctes() + """
SELECT DISTINCT cod_ibge, nome_municipio, sigla_uf, capital FROM feed WHERE sigla_uf IS NOT NULL"""

LOAD_MUNICIPALITIES = "WITH " + dims_ctes() + "\nSELECT cod_ibge, nome_municipio, sigla_uf, capital FROM dim_m"

CAPITAL_MUNICIPALITIES = "WITH " + dims_ctes() + "\nSELECT cod_ibge, nome_municipio, sigla_uf FROM dim_m WHERE capital"

MEMBER_FAILURES = "WITH " + layouts_cte(presets.MOBILE, "mobile_lines", "m") + "," + layouts_cte(
    presets.BROADBAND, "broadband_lines", "b"
) + """
SELECT archive, member_idx, member, 'movel' AS service, failure AS reason FROM m_lay WHERE read AND failure IS NOT NULL
UNION ALL
SELECT archive, member_idx, member, 'banda_larga', failure FROM b_lay WHERE read AND failure IS NOT NULL"""

MOBILE_STAGED_ROWS = "WITH " + mobile_staged_ctes() + """
SELECT archive, member_idx, line_no, period_pos, ano, mes, cod_ibge, operator, acessos_total, acessos_prepago,
       acessos_pospago, acessos_2g, acessos_3g, acessos_4g, acessos_5g, member
FROM mobile_staged"""

BROADBAND_STAGED_ROWS = "WITH " + broadband_staged_ctes() + """
SELECT archive, member_idx, line_no, ano, mes, cod_ibge, operator, tecnologia, velocidade_contratada, acessos_total,
       acessos_fibra, acessos_cabo, acessos_xdsl, acessos_radio, acessos_satelite
FROM broadband_staged"""

BROADBAND_GRAIN_SUMS = broadband_fact_ctes() + """
SELECT archive, member_idx, ano, mes, data_referencia, operator, cod_ibge, tecnologia, velocidade_contratada,
       acessos_total, acessos_fibra, acessos_cabo, acessos_xdsl, acessos_radio, acessos_satelite, rows
FROM b_grain"""

MOBILE_FACTS = mobile_fact_ctes() + f"\nSELECT {MOBILE_FACT_SELECT} FROM fato_movel"
MOBILE_FACTS_BACKFILL = mobile_fact_ctes(2019, 2026) + f"\nSELECT {MOBILE_FACT_SELECT} FROM fato_movel"
BROADBAND_FACTS_NULL_SAFE = broadband_fact_ctes(null_safe=True) + f"\nSELECT {BROADBAND_FACT_SELECT} FROM fato_bl"
BROADBAND_FACTS = broadband_fact_ctes() + f"\nSELECT {BROADBAND_FACT_SELECT} FROM fato_bl"
BROADBAND_FACTS_RELOADED = broadband_fact_ctes() + f"""
SELECT {BROADBAND_FACT_SELECT} FROM fato_bl
UNION ALL
SELECT {BROADBAND_FACT_SELECT} FROM fato_bl WHERE velocidade_contratada IS NULL OR tecnologia IS NULL"""

MARKET_SHARE = mobile_fact_ctes() + _market_share("fato_movel")
MARKET_SHARE_SUMMED = mobile_fact_ctes(summed=True) + _market_share("fato_movel")
MARKET_SHARE_STREAM = mobile_fact_ctes() + """,
ms AS (""" + _market_share("fato_movel") + """)
SELECT data_referencia, sigla_uf, nome_operadora, acessos, total_uf, market_share_pct FROM ms"""

PENETRATION_4G5G = _penetration(False)
PENETRATION_4G5G_NULL_AS_ZERO = _penetration(True)

TECHNOLOGY_MIX = broadband_fact_ctes() + """
SELECT f.data_referencia, CAST(f.ano AS SMALLINT) AS ano, CAST(f.mes AS SMALLINT) AS mes, g.nome_regiao, g.sigla_uf,
       f.tecnologia, CAST(sum(f.acessos_total) AS BIGINT) AS acessos, CAST(sum(f.acessos_fibra) AS BIGINT) AS acessos_fibra,
       CAST(sum(f.acessos_cabo) AS BIGINT) AS acessos_cabo, CAST(sum(f.acessos_xdsl) AS BIGINT) AS acessos_xdsl,
       CAST(sum(f.acessos_radio) AS BIGINT) AS acessos_radio, CAST(sum(f.acessos_satelite) AS BIGINT) AS acessos_satelite
FROM fato_bl f JOIN geo g USING (cod_ibge)
GROUP BY ALL"""

TECHNOLOGY_MIX_NATIONAL = broadband_fact_ctes() + """
SELECT f.data_referencia, f.tecnologia, CAST(sum(f.acessos_total) AS BIGINT) AS acessos,
       CAST(sum(f.acessos_fibra) AS BIGINT) AS acessos_fibra, CAST(sum(f.acessos_cabo) AS BIGINT) AS acessos_cabo,
       CAST(sum(f.acessos_xdsl) AS BIGINT) AS acessos_xdsl, CAST(sum(f.acessos_radio) AS BIGINT) AS acessos_radio,
       CAST(sum(f.acessos_satelite) AS BIGINT) AS acessos_satelite
FROM fato_bl f JOIN geo g USING (cod_ibge)
GROUP BY ALL"""

NATIONAL_OPERATOR_SHARE = mobile_fact_ctes() + f"""
SELECT f.data_referencia, o.nome_operadora, CAST(sum(f.acessos_total) AS BIGINT) AS acessos,
       CAST(sum(sum(f.acessos_total)) OVER (PARTITION BY f.data_referencia) AS BIGINT) AS total,
       {pct('sum(f.acessos_total)', 'sum(sum(f.acessos_total)) OVER (PARTITION BY f.data_referencia)')} AS share_pct
FROM fato_movel f JOIN ops o USING (id_operadora)
GROUP BY f.data_referencia, o.nome_operadora"""

REGIONAL_OPERATOR_SHARE = mobile_fact_ctes() + f"""
SELECT f.data_referencia, g.nome_regiao, o.nome_operadora, CAST(sum(f.acessos_total) AS BIGINT) AS acessos,
       CAST(sum(sum(f.acessos_total)) OVER (PARTITION BY f.data_referencia, g.nome_regiao) AS BIGINT) AS total_regiao,
       {pct('sum(f.acessos_total)', 'sum(sum(f.acessos_total)) OVER (PARTITION BY f.data_referencia, g.nome_regiao)')} AS share_pct
FROM fato_movel f JOIN geo g USING (cod_ibge) JOIN ops o USING (id_operadora)
GROUP BY f.data_referencia, g.nome_regiao, o.nome_operadora"""

MOBILE_GENERATION_MIX = mobile_fact_ctes() + """
SELECT f.data_referencia, g.sigla_uf, CAST(sum(acessos_total) AS BIGINT) AS acessos,
       CAST(sum(acessos_2g) AS BIGINT) AS acessos_2g, CAST(sum(acessos_3g) AS BIGINT) AS acessos_3g,
       CAST(sum(acessos_4g) AS BIGINT) AS acessos_4g, CAST(sum(acessos_5g) AS BIGINT) AS acessos_5g
FROM fato_movel f JOIN geo g USING (cod_ibge)
GROUP BY ALL"""

PREPAID_POSTPAID_MIX = mobile_fact_ctes() + f"""
SELECT f.data_referencia, g.sigla_uf, o.nome_operadora, CAST(sum(acessos_total) AS BIGINT) AS acessos,
       CAST(sum(acessos_prepago) AS BIGINT) AS prepago, CAST(sum(acessos_pospago) AS BIGINT) AS pospago,
       {pct('sum(acessos_prepago)', 'sum(acessos_total)')} AS prepaid_pct
FROM fato_movel f JOIN geo g USING (cod_ibge) JOIN ops o USING (id_operadora)
GROUP BY ALL"""

PENETRATION_4G5G_BY_STATE = mobile_fact_ctes() + f"""
SELECT g.sigla_uf, g.nome_regiao, f.data_referencia, CAST(sum(acessos_total) AS BIGINT) AS acessos_total,
       CAST(sum(acessos_4g) AS BIGINT) AS acessos_4g, CAST(sum(acessos_5g) AS BIGINT) AS acessos_5g,
       {pct('sum(acessos_4g) + sum(acessos_5g)', 'sum(acessos_total)')} AS pct_4g5g
FROM fato_movel f JOIN geo g USING (cod_ibge)
WHERE f.data_referencia = (SELECT max(data_referencia) FROM fato_movel)
GROUP BY ALL"""

PENETRATION_4G5G_HISTORY = mobile_fact_ctes() + f"""
SELECT f.cod_ibge, f.data_referencia, g.sigla_uf, CAST(sum(acessos_total) AS BIGINT) AS acessos_total,
       CAST(sum(acessos_4g) AS BIGINT) AS acessos_4g, CAST(sum(acessos_5g) AS BIGINT) AS acessos_5g,
       {pct('sum(acessos_4g) + sum(acessos_5g)', 'sum(acessos_total)')} AS pct_4g5g
FROM fato_movel f JOIN geo g USING (cod_ibge)
GROUP BY ALL"""

OPERATORS_PER_MUNICIPALITY = mobile_fact_ctes() + """
SELECT f.cod_ibge, g.sigla_uf, count(DISTINCT CASE WHEN acessos_total > 0 THEN id_operadora END) AS operators,
       CAST(sum(acessos_total) AS BIGINT) AS acessos
FROM fato_movel f JOIN geo g USING (cod_ibge)
WHERE f.data_referencia = (SELECT max(data_referencia) FROM fato_movel)
GROUP BY ALL"""

LATEST_MOBILE_SNAPSHOT = mobile_fact_ctes() + f"""
SELECT {MOBILE_FACT_SELECT} FROM fato_movel WHERE data_referencia = (SELECT max(data_referencia) FROM fato_movel)"""

STATE_MONTH_TOTALS = mobile_fact_ctes() + """
SELECT f.data_referencia, g.sigla_uf, CAST(f.id_operadora AS SMALLINT) AS id_operadora,
       CAST(sum(acessos_total) AS BIGINT) AS operator_total,
       CAST(sum(sum(acessos_total)) OVER (PARTITION BY f.data_referencia, g.sigla_uf) AS BIGINT) AS state_total
FROM fato_movel f JOIN geo g USING (cod_ibge)
GROUP BY f.data_referencia, g.sigla_uf, f.id_operadora"""

MOBILE_FACT_GEOGRAPHY = mobile_fact_ctes() + """
SELECT f.data_referencia, CAST(f.id_operadora AS SMALLINT) AS id_operadora, o.nome_operadora, CAST(f.cod_ibge AS INTEGER) AS cod_ibge,
       g.nome_municipio, g.capital, g.sigla_uf, g.nome_estado, g.nome_regiao,
       CAST(acessos_total AS INTEGER) AS acessos_total, CAST(acessos_4g AS INTEGER) AS acessos_4g,
       CAST(acessos_5g AS INTEGER) AS acessos_5g
FROM fato_movel f JOIN geo g USING (cod_ibge) JOIN ops o USING (id_operadora)"""

BROADBAND_SPEED_MIX = broadband_fact_ctes() + f"""
SELECT f.data_referencia, g.sigla_uf, f.velocidade_contratada, CAST(sum(acessos_total) AS BIGINT) AS acessos,
       {pct('sum(acessos_total)', 'sum(sum(acessos_total)) OVER (PARTITION BY f.data_referencia, g.sigla_uf)')} AS share_pct
FROM fato_bl f JOIN geo g USING (cod_ibge)
GROUP BY f.data_referencia, g.sigla_uf, f.velocidade_contratada"""

FIBER_SHARE_BY_MUNICIPALITY = broadband_fact_ctes() + f"""
SELECT f.cod_ibge, g.sigla_uf, f.data_referencia, CAST(sum(acessos_total) AS BIGINT) AS acessos,
       CAST(sum(acessos_fibra) AS BIGINT) AS acessos_fibra, {pct('sum(acessos_fibra)', 'sum(acessos_total)')} AS fiber_pct
FROM fato_bl f JOIN geo g USING (cod_ibge)
WHERE f.data_referencia = (SELECT max(data_referencia) FROM fato_bl)
GROUP BY ALL"""

BROADBAND_OPERATOR_SHARE = broadband_fact_ctes() + f"""
SELECT f.data_referencia, g.sigla_uf, o.nome_operadora, CAST(sum(acessos_total) AS BIGINT) AS acessos,
       CAST(sum(sum(acessos_total)) OVER (PARTITION BY f.data_referencia, g.sigla_uf) AS BIGINT) AS total_uf,
       {pct('sum(acessos_total)', 'sum(sum(acessos_total)) OVER (PARTITION BY f.data_referencia, g.sigla_uf)')} AS share_pct
FROM fato_bl f JOIN geo g USING (cod_ibge) JOIN ops o USING (id_operadora)
GROUP BY f.data_referencia, g.sigla_uf, o.nome_operadora"""

BROADBAND_SMALL_PROVIDERS_SHARE = broadband_fact_ctes() + f"""
SELECT f.data_referencia, g.sigla_uf,
       CAST(coalesce(sum(CASE WHEN o.nome_operadora = 'Outras' THEN acessos_total END), 0) AS BIGINT) AS outras,
       CAST(sum(acessos_total) AS BIGINT) AS total,
       {pct("coalesce(sum(CASE WHEN o.nome_operadora = 'Outras' THEN acessos_total END), 0)", 'sum(acessos_total)')} AS outras_pct
FROM fato_bl f JOIN geo g USING (cod_ibge) JOIN ops o USING (id_operadora)
GROUP BY ALL"""

BROADBAND_YOY_GROWTH = broadband_fact_ctes() + f""",
t AS (SELECT f.data_referencia, g.sigla_uf, CAST(sum(acessos_total) AS BIGINT) AS acessos
      FROM fato_bl f JOIN geo g USING (cod_ibge) GROUP BY ALL)
SELECT c.data_referencia, c.sigla_uf, c.acessos, p.acessos AS prev_year_acessos,
       {pct('c.acessos - p.acessos', 'p.acessos')} AS growth_pct
FROM t c JOIN t p ON c.sigla_uf = p.sigla_uf AND p.data_referencia = c.data_referencia - INTERVAL 12 MONTH"""


def _cells_ctes() -> str:
    """Cells of read members of both services, with the canonical column of each header."""
    def canon(service):
        aliases = presets.MOBILE_ALIASES if service == presets.MOBILE else presets.BROADBAND_ALIASES
        whens = " ".join(
            f"WHEN column_name IN ({', '.join(repr(a) for a in names)}) THEN '{c}'" for c, names in aliases.items()
        )
        period = (
            " WHEN regexp_matches(column_name, '^[0-9]{4}-') AND length(column_name) = 7 THEN 'period'"
            if service == presets.MOBILE else ""
        )
        return f"CASE {whens}{period} END"

    def cells(prefix, table, service):
        return f"""
{prefix}_cells AS (
  SELECT l.archive, CAST(l.member_idx AS INTEGER) AS member_idx, l.line_no, y.member, '{service}' AS service,
         p AS position, y.header[p] AS column_name, ({fields('l.line')})[p] AS value
  FROM {table} l JOIN {prefix}_lay y ON l.archive = y.archive AND CAST(l.member_idx AS INTEGER) = y.member_idx,
       range(1, y.n_header + 1) t(p)
  WHERE l.line_no >= 1 AND y.read AND coalesce(y.failure, '') <> 'excess_fields'
),
{prefix}_named AS (SELECT *, {canon(service)} AS canonical FROM {prefix}_cells)"""

    return (
        layouts_cte(presets.MOBILE, "mobile_lines", "m") + "," + layouts_cte(presets.BROADBAND, "broadband_lines", "b")
        + "," + cells("m", "mobile_lines", presets.MOBILE) + "," + cells("b", "broadband_lines", presets.BROADBAND)
        + ",\nnamed AS (SELECT * FROM m_named UNION ALL SELECT * FROM b_named)"
    )


COMPANY_OPERATOR_MAP = "WITH " + dims_ctes() + "," + _cells_ctes() + f"""
SELECT value AS company, {_operator('value')} AS operator, CAST(o.id_operadora AS SMALLINT) AS id_operadora,
       count(*) AS rows
FROM named n JOIN ops o ON {_operator('value')} = o.nome_operadora
WHERE canonical = 'empresa'
GROUP BY value, o.id_operadora"""

COUNT_PARSE_AUDIT = "WITH " + _cells_ctes() + f""",
k AS (
  SELECT CASE canonical WHEN 'acessos' THEN 'count' WHEN 'period' THEN 'count' WHEN 'ano' THEN 'year'
                        WHEN 'mes' THEN 'month' WHEN 'cod_ibge' THEN 'code' END AS kind, value AS raw
  FROM named
),
g AS (SELECT kind, raw, count(*) AS cells FROM k WHERE kind IS NOT NULL GROUP BY kind, raw),
p AS (
  SELECT kind, raw, cells,
         CASE kind WHEN 'count' THEN coalesce({lenient('raw')}, 0) WHEN 'year' THEN {lenient('raw')}
                   ELSE {exact('raw')} END AS parsed
  FROM g
)
SELECT kind, raw, parsed, parsed BETWEEN -2147483648 AND 2147483647 AS in_int_range, cells FROM p"""

TECHNOLOGY_LABELS = "WITH " + broadband_staged_ctes() + f""",
g AS (SELECT tecnologia_raw AS label, count(*) AS rows FROM broadband_staged GROUP BY tecnologia_raw)
SELECT label, {_title('label')} AS label_out,
       {', '.join(f"coalesce({_contains_any('label', t)}, false) AS {c.removeprefix('acessos_')}" for c, t in presets.MEDIUM_RULES.items())},
       coalesce(length({_title('label')}) > {presets.MAX_TECHNOLOGY_LABEL}, false) AS too_long, rows
FROM g"""

LATE_ROWS_REPORT = "WITH " + broadband_staged_ctes() + """,
y AS (
  SELECT *, list_filter(list_transform(regexp_extract_all(member, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2),
                                       lambda v: CAST(v AS INTEGER)), lambda v: v BETWEEN 2005 AND 2030) AS years
  FROM broadband_staged
)
SELECT archive, member_idx, years[1] AS member_year, ano, count(*) AS rows, CAST(sum(acessos_total) AS BIGINT) AS acessos
FROM y WHERE len(years) = 1 AND ano < years[1]
GROUP BY archive, member_idx, years[1], ano"""

ORPHAN_FACT_ROWS = "WITH " + dims_ctes() + "," + mobile_staged_ctes() + "," + broadband_staged_ctes() + """
SELECT service, cod_ibge, count(*) AS rows, CAST(sum(acessos_total) AS BIGINT) AS acessos FROM (
  SELECT 'movel' AS service, cod_ibge, acessos_total FROM mobile_staged
  UNION ALL SELECT 'banda_larga', cod_ibge, acessos_total FROM broadband_staged
) WHERE cod_ibge NOT IN (SELECT cod_ibge FROM dim_m)
GROUP BY service, cod_ibge"""

MUNICIPALITY_RESOLUTION_REPORT = "WITH " + dims_ctes() + f""",
f AS (
  SELECT DISTINCT id AS cod_ibge, nome,
         microrregiao.mesorregiao.uf.sigla AS a, regiao_imediata.regiao_intermediaria.uf.sigla AS b
  FROM localities
)
SELECT cod_ibge,
       CASE WHEN a IS NOT NULL THEN 'first' WHEN b IS NOT NULL THEN 'second' ELSE 'none' END AS path,
       coalesce(a, b) AS sigla_uf, coalesce(a <> b, false) AS conflict,
       CASE WHEN coalesce(a, b) IS NULL THEN 'dropped'
            WHEN length(nome) > {presets.MAX_MUNICIPALITY_NAME} OR coalesce(a, b) NOT IN (SELECT sigla_uf FROM states)
            THEN 'rejected' ELSE 'stored' END AS outcome
FROM f"""

STATE_SERVICE_SUMMARY = mobile_fact_ctes() + ",\n" + broadband_fact_ctes().removeprefix("WITH " + dims_ctes() + ",") + """,
m AS (SELECT data_referencia, sigla_uf, CAST(sum(acessos_total) AS BIGINT) AS mobile, count(DISTINCT cod_ibge) AS mm
      FROM fato_movel JOIN geo USING (cod_ibge) GROUP BY data_referencia, sigla_uf),
b AS (SELECT data_referencia, sigla_uf, CAST(sum(acessos_total) AS BIGINT) AS broadband, count(DISTINCT cod_ibge) AS bm
      FROM fato_bl JOIN geo USING (cod_ibge) GROUP BY data_referencia, sigla_uf)
SELECT coalesce(m.data_referencia, b.data_referencia) AS data_referencia, coalesce(m.sigla_uf, b.sigla_uf) AS sigla_uf,
       mobile, broadband, mm AS municipalities_mobile, bm AS municipalities_broadband
FROM m FULL OUTER JOIN b ON m.data_referencia = b.data_referencia AND m.sigla_uf = b.sigla_uf"""

OPERATOR_FOOTPRINT = mobile_fact_ctes() + ",\n" + broadband_fact_ctes().removeprefix("WITH " + dims_ctes() + ",") + """,
u AS (SELECT 'movel' AS service, data_referencia, id_operadora, cod_ibge, acessos_total FROM fato_movel
      UNION ALL SELECT 'banda_larga', data_referencia, id_operadora, cod_ibge, acessos_total FROM fato_bl)
SELECT service, data_referencia, o.nome_operadora,
       count(DISTINCT CASE WHEN acessos_total > 0 THEN u.cod_ibge END) AS municipalities,
       count(DISTINCT CASE WHEN acessos_total > 0 THEN g.sigla_uf END) AS states,
       CAST(sum(acessos_total) AS BIGINT) AS acessos
FROM u JOIN geo g USING (cod_ibge) JOIN ops o USING (id_operadora)
GROUP BY service, data_referencia, o.nome_operadora"""

MUNICIPALITY_COVERAGE_GAPS = mobile_fact_ctes() + """,
last AS (SELECT cod_ibge, max(data_referencia) AS last_month FROM fato_movel GROUP BY cod_ibge)
SELECT m.cod_ibge, m.nome_municipio, m.sigla_uf, l.last_month
FROM dim_m m LEFT JOIN last l USING (cod_ibge)
WHERE l.last_month IS NULL OR l.last_month < (SELECT max(data_referencia) FROM fato_movel)"""

OPERATOR_SHARE_CHANGE = mobile_fact_ctes() + """,
ms AS (""" + _market_share("fato_movel") + """)
SELECT c.data_referencia, c.sigla_uf, c.nome_operadora, c.market_share_pct, p.market_share_pct AS prev_share_pct,
       CAST(c.market_share_pct - p.market_share_pct AS DECIMAL(38,2)) AS change_pp
FROM ms c JOIN ms p ON c.sigla_uf = p.sigla_uf AND c.nome_operadora = p.nome_operadora
                   AND p.data_referencia = c.data_referencia - INTERVAL 1 MONTH"""


def _all_cells(prefix: str, table: str) -> str:
    return f"""
{prefix}_all AS (
  SELECT l.archive, CAST(l.member_idx AS INTEGER) AS member_idx, y.member, l.line_no, CAST(p AS INTEGER) AS position,
         y.header[p] AS column_name, ({fields('l.line')})[p] AS value
  FROM {table} l JOIN {prefix}_lay y ON l.archive = y.archive AND CAST(l.member_idx AS INTEGER) = y.member_idx,
       range(1, y.n_header + 1) t(p)
  WHERE l.line_no >= 1 AND coalesce(y.failure, '') <> 'excess_fields'
)"""


CSV_MEMBER_SCAN = "WITH " + layouts_cte(presets.MOBILE, "mobile_lines", "m") + "," + layouts_cte(
    presets.BROADBAND, "broadband_lines", "b") + "," + _all_cells("m", "mobile_lines") + "," + _all_cells(
    "b", "broadband_lines") + """
SELECT * FROM m_all UNION ALL SELECT * FROM b_all"""


def _canonical_case(service: str, col: str) -> str:
    aliases = presets.MOBILE_ALIASES if service == presets.MOBILE else presets.BROADBAND_ALIASES
    whens = " ".join(
        f"WHEN {col} IN ({', '.join(repr(a) for a in names)}) THEN '{c}'" for c, names in aliases.items()
    )
    if service == presets.MOBILE:
        whens += f" WHEN regexp_matches({col}, '^[0-9]{{4}}-') AND length({col}) = 7 THEN 'period'"
    return f"CASE {whens} END"


MEMBER_HEADERS = "WITH " + layouts_cte(presets.MOBILE, "mobile_lines", "m") + "," + layouts_cte(
    presets.BROADBAND, "broadband_lines", "b") + f"""
SELECT archive, member_idx, member, CAST(p AS INTEGER) AS position, header[p] AS header_name,
       {_canonical_case(presets.MOBILE, 'header[p]')} AS canonical, has_code
FROM m_lay, range(1, n_header + 1) t(p)
UNION ALL
SELECT archive, member_idx, member, CAST(p AS INTEGER), header[p],
       {_canonical_case(presets.BROADBAND, 'header[p]')}, has_code
FROM b_lay, range(1, n_header + 1) t(p)"""

MEMBER_QUALITY_PROFILE = "WITH " + _cells_ctes() + f""",
k AS (
  SELECT archive, member_idx, canonical, value,
         CASE canonical WHEN 'acessos' THEN 'count' WHEN 'period' THEN 'count' WHEN 'ano' THEN 'year'
                        WHEN 'mes' THEN 'month' WHEN 'cod_ibge' THEN 'code' END AS kind
  FROM named WHERE canonical IS NOT NULL
),
p AS (
  SELECT *, CASE WHEN kind IN ('count', 'year') THEN {lenient('value')} WHEN kind IS NOT NULL THEN {exact('value')} END AS parsed
  FROM k
)
SELECT archive, member_idx, canonical, count(*) AS cells, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND kind IS NOT NULL AND parsed IS NULL) AS junk,
       count(*) FILTER (WHERE (kind = 'count' AND parsed NOT BETWEEN -2147483648 AND 2147483647)
                           OR (kind = 'month' AND parsed NOT BETWEEN 1 AND 12)) AS out_of_range
FROM p GROUP BY archive, member_idx, canonical"""

DUPLICATE_LINE_REPORT = "WITH " + layouts_cte(presets.MOBILE, "mobile_lines", "m") + "," + layouts_cte(
    presets.BROADBAND, "broadband_lines", "b") + """,
l AS (
  SELECT 'movel' AS service, array_to_string(y.header, ';') AS header, x.line, x.archive, CAST(x.member_idx AS INTEGER) AS member_idx
  FROM mobile_lines x JOIN m_lay y ON x.archive = y.archive AND CAST(x.member_idx AS INTEGER) = y.member_idx
  WHERE x.line_no >= 1
  UNION ALL
  SELECT 'banda_larga', array_to_string(y.header, ';'), x.line, x.archive, CAST(x.member_idx AS INTEGER)
  FROM broadband_lines x JOIN b_lay y ON x.archive = y.archive AND CAST(x.member_idx AS INTEGER) = y.member_idx
  WHERE x.line_no >= 1
)
SELECT service, header, line, count(*) AS occurrences, count(DISTINCT (archive, member_idx)) AS members
FROM l GROUP BY service, header, line HAVING count(*) > 1"""

MOBILE_SKIPPED_DUPLICATES = mobile_fact_ctes() + """
SELECT v.data_referencia, CAST(v.id_operadora AS SMALLINT) AS id_operadora, CAST(v.cod_ibge AS INTEGER) AS cod_ibge,
       count(*) AS offered, count(*) - 1 AS skipped, CAST(any_value(f.acessos_total) AS BIGINT) AS kept_total,
       CAST(sum(v.acessos_total) AS BIGINT) AS summed_total
FROM m_valid v JOIN fato_movel f USING (data_referencia, id_operadora, cod_ibge)
GROUP BY v.data_referencia, v.id_operadora, v.cod_ibge HAVING count(*) > 1"""

_MS = mobile_fact_ctes() + """,
ms AS (""" + _market_share("fato_movel") + ")"

MARKET_LEADER_BY_STATE = _MS + """,
t AS (SELECT *, max(acessos) OVER (PARTITION BY data_referencia, sigla_uf) AS top FROM ms WHERE total_uf > 0),
r AS (SELECT *, max(CASE WHEN acessos < top THEN acessos END) OVER (PARTITION BY data_referencia, sigla_uf) AS second FROM t)
SELECT data_referencia, sigla_uf, nome_operadora, acessos, market_share_pct, top - second AS lead_margin
FROM r WHERE acessos = top"""

MARKET_CONCENTRATION_HHI = _MS + """
SELECT data_referencia, sigla_uf, sum(power(100.0 * acessos / total_uf, 2)) AS hhi,
       count(*) FILTER (WHERE acessos > 0) AS operators, max(100.0 * acessos / total_uf) AS leader_share
FROM ms WHERE total_uf > 0 GROUP BY data_referencia, sigla_uf"""

TOP_MUNICIPALITIES_5G = mobile_fact_ctes() + """,
p AS (
  SELECT g.sigla_uf, g.cod_ibge, g.nome_municipio, CAST(sum(f.acessos_5g) AS BIGINT) AS acessos_5g
  FROM fato_movel f JOIN geo g USING (cod_ibge)
  WHERE f.data_referencia = (SELECT max(data_referencia) FROM fato_movel)
  GROUP BY g.sigla_uf, g.cod_ibge, g.nome_municipio
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY sigla_uf ORDER BY acessos_5g DESC) AS INTEGER) AS rank
      FROM p WHERE acessos_5g > 0)
SELECT * FROM r WHERE rank <= 10"""

_INCREMENTAL_SPLIT = 6
INCREMENTAL_MEMBER_LOAD = mobile_fact_ctes() + f""",
first_keys AS (
  SELECT DISTINCT data_referencia, id_operadora, cod_ibge FROM m_valid WHERE member_idx < {_INCREMENTAL_SPLIT}
),
second AS (
  SELECT *, member AS fonte_arquivo FROM m_valid WHERE member_idx >= {_INCREMENTAL_SPLIT}
  QUALIFY row_number() OVER (PARTITION BY data_referencia, id_operadora, cod_ibge
                             ORDER BY archive, member_idx, line_no, period_pos) = 1
)
SELECT {MOBILE_FACT_SELECT} FROM second s
WHERE NOT EXISTS (SELECT 1 FROM first_keys k WHERE k.data_referencia = s.data_referencia
                  AND k.id_operadora = s.id_operadora AND k.cod_ibge = s.cod_ibge)"""

RESUME_AFTER_STOP = mobile_fact_ctes() + ",\n" + broadband_fact_ctes(null_safe=True).removeprefix(
    "WITH " + dims_ctes() + ",") + """
SELECT 'fato_movel' AS tabela, data_referencia, CAST(id_operadora AS SMALLINT) AS id_operadora,
       CAST(cod_ibge AS INTEGER) AS cod_ibge, CAST(NULL AS VARCHAR) AS velocidade_contratada,
       CAST(NULL AS VARCHAR) AS tecnologia, CAST(acessos_total AS INTEGER) AS acessos_total
FROM fato_movel
UNION ALL
SELECT 'fato_banda_larga', data_referencia, CAST(id_operadora AS SMALLINT), CAST(cod_ibge AS INTEGER),
       velocidade_contratada, tecnologia, CAST(acessos_total AS INTEGER)
FROM fato_bl"""


MOBILE_REJECTED_ROWS = "WITH " + dims_ctes() + "," + mobile_staged_ctes() + f""",
r AS (
  SELECT archive, member_idx, line_no, period_pos, cod_ibge, mes, acessos_total,
         list_filter([CASE WHEN mes NOT BETWEEN 1 AND 12 THEN 'mes_range' END,
                      CASE WHEN cod_ibge NOT IN (SELECT cod_ibge FROM dim_m) THEN 'cod_ibge_unknown' END,
                      CASE WHEN acessos_total NOT {_INT} THEN 'acessos_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM mobile_staged
)
SELECT * FROM r WHERE len(reasons) > 0"""

BROADBAND_REJECTED_ROWS = broadband_fact_ctes() + f""",
r AS (
  SELECT archive, member_idx, data_referencia, operator, cod_ibge, tecnologia, velocidade_contratada, acessos_total,
         list_filter([CASE WHEN mes NOT BETWEEN 1 AND 12 THEN 'mes_range' END,
                      CASE WHEN cod_ibge NOT IN (SELECT cod_ibge FROM dim_m) THEN 'cod_ibge_unknown' END,
                      CASE WHEN length(velocidade_contratada) > {presets.MAX_SPEED_LABEL} THEN 'velocidade_length' END,
                      CASE WHEN length(tecnologia) > {presets.MAX_TECHNOLOGY_LABEL} THEN 'tecnologia_length' END,
                      CASE WHEN NOT (acessos_total {_INT} AND coalesce(acessos_fibra, 0) {_INT}
                                     AND coalesce(acessos_cabo, 0) {_INT} AND coalesce(acessos_xdsl, 0) {_INT}
                                     AND coalesce(acessos_radio, 0) {_INT} AND coalesce(acessos_satelite, 0) {_INT})
                           THEN 'acessos_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM b_grain
)
SELECT * FROM r WHERE len(reasons) > 0"""

MEMBER_ROW_COUNTS = mobile_fact_ctes() + ",\n" + broadband_fact_ctes().removeprefix("WITH " + dims_ctes() + ",") + f""",
m_first AS (
  SELECT archive, member_idx, row_number() OVER (PARTITION BY data_referencia, id_operadora, cod_ibge
                                                  ORDER BY archive, member_idx, line_no, period_pos) = 1 AS first
  FROM m_valid
),
m_counts AS (
  SELECT y.archive, y.member_idx, y.member, 'movel' AS service, y.data_lines,
         (SELECT count(*) FROM mobile_staged s WHERE s.archive = y.archive AND s.member_idx = y.member_idx) AS staged,
         (SELECT count(*) FROM mobile_staged s WHERE s.archive = y.archive AND s.member_idx = y.member_idx
            AND NOT (mes BETWEEN 1 AND 12 AND cod_ibge IN (SELECT cod_ibge FROM dim_m) AND acessos_total {_INT})) AS rejected,
         (SELECT count(*) FROM m_first f WHERE f.archive = y.archive AND f.member_idx = y.member_idx AND NOT f.first) AS skipped,
         (SELECT count(*) FROM m_first f WHERE f.archive = y.archive AND f.member_idx = y.member_idx AND f.first) AS inserted
  FROM m_lay y WHERE y.read
),
b_first AS (
  SELECT archive, member_idx, velocidade_contratada IS NULL OR tecnologia IS NULL OR
         row_number() OVER (PARTITION BY data_referencia, id_operadora, cod_ibge, velocidade_contratada, tecnologia
                            ORDER BY archive, member_idx) = 1 AS first
  FROM b_valid
),
b_counts AS (
  SELECT y.archive, y.member_idx, y.member, 'banda_larga' AS service, y.data_lines,
         (SELECT count(*) FROM broadband_staged s WHERE s.archive = y.archive AND s.member_idx = y.member_idx) AS staged,
         (SELECT count(*) FROM b_grain g WHERE g.archive = y.archive AND g.member_idx = y.member_idx)
           - (SELECT count(*) FROM b_valid v WHERE v.archive = y.archive AND v.member_idx = y.member_idx) AS rejected,
         (SELECT count(*) FROM b_first f WHERE f.archive = y.archive AND f.member_idx = y.member_idx AND NOT f.first) AS skipped,
         (SELECT count(*) FROM b_first f WHERE f.archive = y.archive AND f.member_idx = y.member_idx AND f.first) AS inserted
  FROM b_lay y WHERE y.read
)
SELECT * FROM m_counts UNION ALL SELECT * FROM b_counts"""

ORACLES: dict[str, str] = {
    "member_manifest": MEMBER_MANIFEST,
    "member_failures": MEMBER_FAILURES,
    "municipality_feed_flatten": MUNICIPALITY_FEED_FLATTEN,
    "load_municipalities": LOAD_MUNICIPALITIES,
    "capital_municipalities": CAPITAL_MUNICIPALITIES,
    "mobile_staged_rows": MOBILE_STAGED_ROWS,
    "broadband_staged_rows": BROADBAND_STAGED_ROWS,
    "broadband_grain_sums": BROADBAND_GRAIN_SUMS,
    "mobile_stream_load": MOBILE_FACTS,
    "backfill_window_load": MOBILE_FACTS_BACKFILL,
    "broadband_stream_load": BROADBAND_FACTS_NULL_SAFE,
    "market_share": MARKET_SHARE,
    "market_share_summed": MARKET_SHARE_SUMMED,
    "market_share_stream": MARKET_SHARE_STREAM,
    "penetration_4g5g": PENETRATION_4G5G,
    "penetration_4g5g_null_as_zero": PENETRATION_4G5G_NULL_AS_ZERO,
    "technology_mix": TECHNOLOGY_MIX,
    "technology_mix_national": TECHNOLOGY_MIX_NATIONAL,
    "national_operator_share": NATIONAL_OPERATOR_SHARE,
    "regional_operator_share": REGIONAL_OPERATOR_SHARE,
    "mobile_generation_mix": MOBILE_GENERATION_MIX,
    "prepaid_postpaid_mix": PREPAID_POSTPAID_MIX,
    "penetration_4g5g_by_state": PENETRATION_4G5G_BY_STATE,
    "penetration_4g5g_history": PENETRATION_4G5G_HISTORY,
    "operators_per_municipality": OPERATORS_PER_MUNICIPALITY,
    "latest_mobile_snapshot": LATEST_MOBILE_SNAPSHOT,
    "state_month_totals": STATE_MONTH_TOTALS,
    "mobile_fact_geography": MOBILE_FACT_GEOGRAPHY,
    "broadband_speed_mix": BROADBAND_SPEED_MIX,
    "fiber_share_by_municipality": FIBER_SHARE_BY_MUNICIPALITY,
    "broadband_operator_share": BROADBAND_OPERATOR_SHARE,
    "broadband_small_providers_share": BROADBAND_SMALL_PROVIDERS_SHARE,
    "broadband_yoy_growth": BROADBAND_YOY_GROWTH,
    "company_operator_map": COMPANY_OPERATOR_MAP,
    "count_parse_audit": COUNT_PARSE_AUDIT,
    "technology_labels": TECHNOLOGY_LABELS,
    "late_rows_report": LATE_ROWS_REPORT,
    "orphan_fact_rows": ORPHAN_FACT_ROWS,
    "municipality_resolution_report": MUNICIPALITY_RESOLUTION_REPORT,
    "state_service_summary": STATE_SERVICE_SUMMARY,
    "operator_footprint": OPERATOR_FOOTPRINT,
    "municipality_coverage_gaps": MUNICIPALITY_COVERAGE_GAPS,
    "operator_share_change": OPERATOR_SHARE_CHANGE,
    "csv_member_scan": CSV_MEMBER_SCAN,
    "member_headers": MEMBER_HEADERS,
    "member_quality_profile": MEMBER_QUALITY_PROFILE,
    "duplicate_line_report": DUPLICATE_LINE_REPORT,
    "mobile_skipped_duplicates": MOBILE_SKIPPED_DUPLICATES,
    "market_leader_by_state": MARKET_LEADER_BY_STATE,
    "market_concentration_hhi": MARKET_CONCENTRATION_HHI,
    "top_municipalities_5g": TOP_MUNICIPALITIES_5G,
    "incremental_member_load": INCREMENTAL_MEMBER_LOAD,
    "resume_after_stop": RESUME_AFTER_STOP,
    "mobile_rejected_rows": MOBILE_REJECTED_ROWS,
    "broadband_rejected_rows": BROADBAND_REJECTED_ROWS,
    "member_row_counts": MEMBER_ROW_COUNTS,
}
