"""Reference SQL (DuckDB dialect) for the house-sales jobs, used by the tests
to check the Spark jobs on the same tables registered as views."""


def number(c: str) -> str:
    """Text that, trimmed, is a decimal number, as a double; else NULL."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


NUMERIC = ["price", "sqm", "years", "bedrooms", "bathrooms"]
ALL_COLUMNS = ["_c0", "date", "postcode", "property_type", "new_build", "estate_type", "number", "street",
               "town", "district", "transaction_category", "Adress", "index", "price", "sqm", "years",
               "bedrooms", "bathrooms", "en_suite"]
_ALLOWED = "('flat', 'terraced', 'semi-detached', 'detached')"

PROPERTY_TYPES_MERGED_SQL = """
SELECT * REPLACE (CASE property_type WHEN 'FLAT' THEN 'flat' WHEN 'terrace' THEN 'terraced'
                  WHEN 'semi detached' THEN 'semi-detached' ELSE property_type END AS property_type)
FROM house_sales"""

SALES_WITH_UNLISTED_PROPERTY_TYPE_SQL = f"""
SELECT * FROM house_sales WHERE property_type IS NOT NULL AND property_type NOT IN {_ALLOWED}"""

SALES_WITH_FIVE_OR_MORE_BEDROOMS_SQL = f"SELECT * FROM house_sales WHERE {number('bedrooms')} >= 5"

UNLISTED_PROPERTY_TYPES_SQL = f"""
SELECT DISTINCT property_type AS value FROM house_sales
WHERE property_type IS NULL OR property_type NOT IN {_ALLOWED}"""

FLAT_SALES_SQL = "SELECT * FROM house_sales WHERE property_type = 'flat'"

ROW_NUMBER_AND_NUMERIC_TEXT_SQL = "SELECT _c0, price, sqm, years, bedrooms, bathrooms FROM house_sales"

NUMERIC_TEXT_AS_DOUBLES_SQL = "SELECT * REPLACE (" + ", ".join(
    f"{number(c)} AS {c}" for c in NUMERIC) + ") FROM house_sales"

ROW_ID_FIRST_SQL = "SELECT _c0 AS row_id, * EXCLUDE (_c0) FROM house_sales"

SIMPLIFIED_ADDRESS_SQL = """
SELECT _c0, regexp_replace(lower("Adress"), '[^\\p{L}\\p{Nd}\\s]', '', 'g') AS "Adress" FROM house_sales"""

ADDRESS_TOKENS_SQL = """
SELECT _c0, CASE WHEN "Adress" IS NOT NULL THEN
  list_filter(regexp_split_to_array(regexp_replace(lower("Adress"), '[^\\p{L}\\p{Nd}\\s]', '', 'g'), '\\s+'),
              lambda x: x <> '') END AS tokens
FROM house_sales"""

HOLDOUT_SPLIT_SQL = """
SELECT _c0, CASE WHEN ('0x' || substr(md5('123:' || CAST(_c0 AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296
            THEN 'validation' ELSE 'train' END AS split FROM house_sales"""

NUMERIC_QUARTILES_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max FROM (SELECT {number(c)} AS x FROM house_sales) t""" for c in NUMERIC)

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS count, avg({number(f'"{c}"')}) AS mean,
    stddev_samp({number(f'"{c}"')}) AS stddev, min("{c}") AS min, max("{c}") AS max FROM house_sales"""
    if c != "_c0" else
    """SELECT '_c0', count(_c0), avg(_c0), stddev_samp(_c0), CAST(min(_c0) AS VARCHAR),
       CAST(max(_c0) AS VARCHAR) FROM house_sales"""
    for c in ALL_COLUMNS)

CATEGORICAL_DISTINCT_VALUES_SQL = " UNION ".join(
    f"""SELECT DISTINCT '{c}' AS "column", CAST("{c}" AS VARCHAR) AS value FROM house_sales"""
    for c in ["property_type", "new_build", "estate_type", "town", "district",
              "transaction_category", "index", "en_suite"])

NON_NULL_COUNTS_PER_TOWN_SQL = "SELECT town, " + ", ".join(
    f'count("{c}") AS "{c}"' for c in ALL_COLUMNS if c != "town") + \
    " FROM house_sales WHERE town IS NOT NULL GROUP BY town"

LEVEL_FREQUENCIES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", "{c}" AS value, count(*) AS n FROM house_sales
        WHERE "{c}" IS NOT NULL GROUP BY "{c}\""""
    for c in ["property_type", "new_build", "estate_type", "town", "transaction_category", "en_suite"])

FIRST_FIVE_SALES_SQL = "SELECT * FROM house_sales ORDER BY _c0 LIMIT 5"

LAST_FIVE_SALES_SQL = "SELECT * FROM (SELECT * FROM house_sales ORDER BY _c0 DESC LIMIT 5) ORDER BY _c0"

TOP_DISTRICTS_BY_PRICED_SALES_SQL = """
SELECT district, n, CAST(row_number() OVER (ORDER BY n DESC, district) AS INTEGER) AS rank
FROM (SELECT district, count(price) AS n FROM house_sales WHERE district IS NOT NULL GROUP BY district)
ORDER BY n DESC, district LIMIT 10"""


def _corr(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


NUMERIC_CORRELATIONS_SQL = "WITH v AS (SELECT " + ", ".join(
    f"{number(c)} AS {c}" for c in NUMERIC) + " FROM house_sales) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} AS corr FROM v" for a in NUMERIC for b in NUMERIC)

_FEATURES = ["sqm", "years", "bedrooms", "bathrooms", "en_suite"]
PRICE_CORRELATION_RANK_SQL = "WITH v AS (SELECT " + ", ".join(
    f"{number(c)} AS {c}" for c in ["price"] + _FEATURES) + " FROM house_sales), c AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {_corr(f, 'price')} AS corr FROM v" for f in _FEATURES) + """)
SELECT feature, corr, CAST(row_number() OVER (ORDER BY corr IS NULL, abs(corr) DESC, feature) AS INTEGER) AS rank
FROM c"""

FEATURE_ARRAYS_SQL = "SELECT _c0, [price, sqm, years, bedrooms, bathrooms] AS features FROM (SELECT _c0, " + \
    ", ".join(f"{number(c)} AS {c}" for c in NUMERIC) + " FROM house_sales) v WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC)

SCALED_FEATURE_ARRAYS_SQL = "WITH v AS (SELECT _c0, " + ", ".join(f"{number(c)} AS {c}" for c in NUMERIC) + \
    " FROM house_sales), r AS (SELECT * FROM v WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC) + \
    "), s AS (SELECT " + ", ".join(f"stddev_samp({c}) AS s_{c}" for c in NUMERIC) + " FROM r) SELECT _c0, [" + \
    ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in NUMERIC) + \
    "] AS features_scaled FROM r, s"

PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {number('price')} AS x FROM house_sales),
x AS (SELECT x FROM v WHERE x IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * pow(count(*), -1.0 / 3) AS h FROM x),
b AS (SELECT n, lo, hi, greatest(1, least(50, CASE WHEN h > 0 THEN CAST(ceil((hi - lo) / h) AS BIGINT)
                                              ELSE CAST(floor(sqrt(n)) AS BIGINT) END)) AS bins FROM s),
w AS (SELECT n, lo, hi, bins, (hi - lo) / bins AS width FROM b),
c AS (SELECT least(CAST(floor((x - lo) / width) AS BIGINT) + 1, bins) AS bin, count(*) AS cnt
      FROM x, w GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * width AS lower, lo + i * width AS upper,
       coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * width) AS density
FROM w, range(1, bins + 1) r(i) LEFT JOIN c ON c.bin = i"""

PRICE_DENSITY_SQL = f"""
WITH x AS (SELECT {number('price')} AS x FROM house_sales WHERE {number('price')} IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM x),
b AS (SELECT *, 1.059 * CASE WHEN iqr > 0 THEN least(sd, iqr / 1.349) ELSE sd END * pow(n, -0.2) AS bw FROM s),
g AS (SELECT CAST(i AS INTEGER) AS point, lo - 3 * bw + i * (hi - lo + 6 * bw) / 99 AS gx, n, bw
      FROM b, range(100) t(i) WHERE n >= 2 AND bw > 0)
SELECT point, gx AS x, sum(exp(-0.5 * pow((gx - x) / bw, 2))) / (n * bw * sqrt(2 * pi())) AS density
FROM g, x GROUP BY point, gx, n, bw"""

PRICE_DENSITY_BY_TYPE_SQL = f"""
WITH x AS (SELECT property_type, {number('price')} AS x FROM house_sales
           WHERE property_type IS NOT NULL AND {number('price')} IS NOT NULL),
s AS (SELECT property_type, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM x GROUP BY property_type),
b AS (SELECT *, 1.059 * CASE WHEN iqr > 0 THEN least(sd, iqr / 1.349) ELSE sd END * pow(n, -0.2) AS bw FROM s),
g AS (SELECT property_type, CAST(i AS INTEGER) AS point, lo - 3 * bw + i * (hi - lo + 6 * bw) / 99 AS gx, n, bw
      FROM b, range(100) t(i) WHERE n >= 2 AND bw > 0)
SELECT g.property_type, point, gx AS x,
       sum(exp(-0.5 * pow((gx - x) / bw, 2))) / (n * bw * sqrt(2 * pi())) AS density
FROM g JOIN x ON g.property_type = x.property_type GROUP BY g.property_type, point, gx, n, bw"""

_CATEGORICAL = ["property_type", "new_build", "estate_type", "town", "district", "transaction_category", "en_suite"]


def _levels(columns: list[str], where: str = "TRUE") -> str:
    """Frequency levels per column: most frequent first, ties by code point."""
    counts = " UNION ALL ".join(
        f"""SELECT '{c}' AS "column", "{c}" AS label, count(*) AS n FROM house_sales
            WHERE "{c}" IS NOT NULL AND {where} GROUP BY "{c}\"""" for c in columns)
    return f"""SELECT "column", label,
        CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, label) - 1 AS INTEGER) AS label_index
        FROM ({counts}) c"""


FREQUENCY_LEVELS_SQL = f"""SELECT "column", label_index, label FROM ({_levels(_CATEGORICAL)}) l"""

PROPERTY_TYPE_ONE_HOT_SQL = f"""
WITH l AS ({_levels(['property_type'])}), size AS (SELECT count(*) AS k FROM l)
SELECT h._c0, CAST(l.label_index AS DOUBLE) AS property_type_indexed,
       CASE WHEN l.label_index IS NOT NULL THEN
         list_transform(range(size.k - 1), lambda i: CASE WHEN i = l.label_index THEN 1.0 ELSE 0.0 END) END
         AS property_type_encoded
FROM house_sales h CROSS JOIN size LEFT JOIN l ON h.property_type = l.label"""

INDEXED_HOUSES_SQL = f"""
WITH l AS ({_levels(_CATEGORICAL)}), d AS ({NUMERIC_TEXT_AS_DOUBLES_SQL})
SELECT d.*, """ + ", ".join(
    f"CAST(l{i}.label_index AS DOUBLE) AS {c}_indexed" for i, c in enumerate(_CATEGORICAL)) + " FROM d " + " ".join(
    f"""LEFT JOIN l AS l{i} ON l{i}."column" = '{c}' AND l{i}.label = d."{c}\"""" for i, c in enumerate(_CATEGORICAL))

ODD_ROWS_WITH_EVEN_ROW_LEVELS_SQL = f"""
WITH l AS ({_levels(['property_type', 'town'], '_c0 % 2 = 0')})
SELECT h._c0, h.property_type, h.town, CAST(p.label_index AS DOUBLE) AS property_type_indexed,
       CAST(t.label_index AS DOUBLE) AS town_indexed
FROM house_sales h
LEFT JOIN l p ON p."column" = 'property_type' AND p.label = h.property_type
LEFT JOIN l t ON t."column" = 'town' AND t.label = h.town
WHERE h._c0 % 2 = 1"""


def _bin(v: str, lo: str, hi: str) -> str:
    return (f"CASE WHEN {hi} = {lo} THEN 0 WHEN {v} = {hi} THEN 9 "
            f"ELSE least(CAST(floor(10 * ({v} - {lo}) / ({hi} - {lo})) AS INTEGER), 9) END")


_PAIR_PARTS = []
for _i, _a in enumerate(NUMERIC):
    _PAIR_PARTS.append(f"""SELECT '{_a}' AS col_a, '{_a}' AS col_b, {_bin(_a, 'lo', 'hi')} AS x_bin,
        CAST(NULL AS INTEGER) AS y_bin, count(*) AS n
        FROM v, (SELECT min({_a}) AS lo, max({_a}) AS hi FROM v) e WHERE {_a} IS NOT NULL GROUP BY 1, 2, 3, 4""")
    for _b in NUMERIC[_i + 1:]:
        _PAIR_PARTS.append(f"""SELECT '{_a}', '{_b}', {_bin(_a, 'alo', 'ahi')}, {_bin(_b, 'blo', 'bhi')}, count(*)
        FROM v, (SELECT min({_a}) AS alo, max({_a}) AS ahi, min({_b}) AS blo, max({_b}) AS bhi FROM v
                 WHERE {_a} IS NOT NULL AND {_b} IS NOT NULL) e
        WHERE {_a} IS NOT NULL AND {_b} IS NOT NULL GROUP BY 1, 2, 3, 4""")

NUMERIC_PAIR_BIN_COUNTS_SQL = "WITH v AS (SELECT " + ", ".join(f"{number(c)} AS {c}" for c in NUMERIC) + \
    " FROM house_sales) " + " UNION ALL ".join(_PAIR_PARTS)

CATEGORY_INDEXES_SQL = f"""
WITH l AS ({_levels(_CATEGORICAL)})
SELECT h._c0, """ + ", ".join(
    f"CAST(l{i}.label_index AS DOUBLE) AS {c}_indexed" for i, c in enumerate(_CATEGORICAL)) + " FROM house_sales h " + \
    " ".join(f"""LEFT JOIN l AS l{i} ON l{i}."column" = '{c}' AND l{i}.label = h."{c}\""""
             for i, c in enumerate(_CATEGORICAL))

_HELD_OUT = "('0x' || substr(md5('123:' || CAST(_c0 AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296"

HELD_OUT_ROWS_WITH_TRAINING_LEVELS_SQL = f"""
WITH l AS ({_levels(_CATEGORICAL, 'NOT ' + _HELD_OUT)})
SELECT h._c0, """ + ", ".join(f'h."{c}"' for c in _CATEGORICAL) + ", " + ", ".join(
    f"CAST(l{i}.label_index AS DOUBLE) AS {c}_indexed" for i, c in enumerate(_CATEGORICAL)) + " FROM house_sales h " + \
    " ".join(f"""LEFT JOIN l AS l{i} ON l{i}."column" = '{c}' AND l{i}.label = h."{c}\""""
             for i, c in enumerate(_CATEGORICAL)) + f" WHERE {_HELD_OUT}"

NUMERIC_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", * FROM ({PRICE_HISTOGRAM_SQL.replace(number('price'), number(c))}) h{i}"
    for i, c in enumerate(NUMERIC))

_CATEGORY_LEVELS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS level, {number('price')} AS x FROM house_sales"
    for c in ["property_type", "new_build", "estate_type", "town"])

PRICE_DENSITY_BY_CATEGORY_SQL = f"""
WITH x AS (SELECT * FROM ({_CATEGORY_LEVELS}) u WHERE level IS NOT NULL AND x IS NOT NULL),
s AS (SELECT "column", level, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM x GROUP BY 1, 2),
b AS (SELECT *, 1.059 * CASE WHEN iqr > 0 THEN least(sd, iqr / 1.349) ELSE sd END * pow(n, -0.2) AS bw FROM s),
g AS (SELECT "column", level, CAST(i AS INTEGER) AS point, lo - 3 * bw + i * (hi - lo + 6 * bw) / 99 AS gx, n, bw
      FROM b, range(100) t(i) WHERE n >= 2 AND bw > 0)
SELECT g."column", g.level, point, gx AS x,
       sum(exp(-0.5 * pow((gx - x) / bw, 2))) / (n * bw * sqrt(2 * pi())) AS density
FROM g JOIN x ON g."column" = x."column" AND g.level = x.level GROUP BY 1, 2, 3, 4, n, bw"""

COLUMN_TYPES_AND_COUNTS_SQL = """
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name AS "column",
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END AS type, n.non_null
FROM information_schema.columns c JOIN (""" + " UNION ALL ".join(
    f"""SELECT '{col}' AS name, count("{col}") AS non_null FROM house_sales""" for col in ALL_COLUMNS) + """) n
  ON n.name = c.column_name
WHERE c.table_name = 'house_sales'"""

# Values as written to CSV and read back: text with surrounding white space removed, empty as NULL.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def csv_text(c: str) -> str:
    return f"nullif(trim(CAST(\"{c}\" AS VARCHAR), {_WS}), '')"


HOUSES_AS_CSV_TEXT_SQL = "SELECT " + ", ".join(f"{csv_text(c)} AS _c{i}" for i, c in enumerate(ALL_COLUMNS)) + \
    " FROM house_sales"
