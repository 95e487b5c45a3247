"""Reference SQL (DuckDB dialect) for the search-volume jobs, used by the
tests to check the Spark jobs on the same tables registered as views."""

from tillage.plans.houses_sql import number

_DMY = ("CAST(CASE WHEN regexp_full_match(start, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
        "THEN try_strptime(start, '%d/%m/%Y') END AS DATE)")
_Q = f"CASE WHEN regexp_replace(queries, '^\\s+|\\s+$', '', 'g') = '<1' THEN 0.0 ELSE {number('queries')} END"

# One value per (series, day): the mean of the day's numbers.
SERIES = f"""
series AS (SELECT country, day, avg(q) AS queries
           FROM (SELECT country, {_DMY} AS day, {_Q} AS q FROM search_volume) t
           WHERE day IS NOT NULL AND q IS NOT NULL GROUP BY country, day)"""

RENAMED_BY_POSITION_SQL = "SELECT row_id, start AS day_text, country AS series, queries FROM search_volume"

DAY_FIRST_DATES_SQL = f"SELECT row_id, {_DMY} AS start, country, queries FROM search_volume"

ROW_WEEKDAYS_SQL = f"SELECT row_id, {_DMY} AS start, CAST(isodow({_DMY}) - 1 AS INTEGER) AS weekday FROM search_volume"

SERIES_VALUES_SQL = f"WITH {SERIES} SELECT country, day, queries FROM series"

SERIES_MEANS_SQL = f"WITH {SERIES} SELECT country, avg(queries) AS queries, count(*) AS days FROM series GROUP BY country"

WEEKDAY_MEANS_SQL = f"""WITH {SERIES}
SELECT CAST(isodow(day) - 1 AS INTEGER) AS weekday, avg(queries) AS queries FROM series GROUP BY 1"""

WEEKDAY_MEAN_INTERVALS_SQL = f"""WITH {SERIES},
g AS (SELECT country, CAST(isodow(day) - 1 AS INTEGER) AS weekday, count(*) AS n, avg(queries) AS mean,
             stddev_samp(queries) AS s FROM series GROUP BY 1, 2)
SELECT country, weekday, n, mean, CASE WHEN n > 1 THEN mean - 1.96 * s / sqrt(n) END AS lower,
       CASE WHEN n > 1 THEN mean + 1.96 * s / sqrt(n) END AS upper FROM g"""

AUTOCORRELATION_SQL = f"""WITH {SERIES},
c AS (SELECT country, queries AS x, row_number() OVER (PARTITION BY country ORDER BY day) AS t,
             avg(queries) OVER (PARTITION BY country) AS m, count(*) OVER (PARTITION BY country) AS n FROM series),
d AS (SELECT country, t, x - m AS d, n FROM c),
den AS (SELECT country, sum(d * d) AS s0, any_value(n) AS n FROM d GROUP BY country),
lags AS (SELECT CAST(k AS INTEGER) AS lag FROM range(41) r(k)),
num AS (SELECT a.country, lags.lag, sum(a.d * b.d) AS s FROM d a JOIN lags ON TRUE
        JOIN d b ON a.country = b.country AND b.t = a.t - lags.lag GROUP BY a.country, lags.lag),
r AS (SELECT num.country, num.lag, num.s / den.s0 AS acf, den.n FROM num JOIN den USING (country)
      WHERE den.n >= 2 AND den.s0 > 0 AND num.lag <= least(40, den.n - 1))
SELECT country, lag, acf,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) FILTER (WHERE lag > 0)
            OVER (PARTITION BY country ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END
       AS band
FROM r"""


def _det3(m) -> str:
    (a, b, c), (d, e, f), (g, h, i) = m
    return f"(({a})*(({e})*({i})-({f})*({h})) - ({b})*(({d})*({i})-({f})*({g})) + ({c})*(({d})*({h})-({e})*({g})))"


def _ar_order(p: int) -> str:
    """AR(p) by least squares of x_t on 1, x_{t-1}..x_{t-p} per series, from
    centred sums over the fitting rows, solved by Cramer's rule."""
    xs = [f"x{k}" for k in range(1, p + 1)]
    s = {(i, j): f"s{i}{j}" for i in range(1, p + 1) for j in range(1, p + 1)}
    sums = ", ".join(f"sum((x{i} - m{i}) * (x{j} - m{j})) AS s{i}{j}"
                     for i in range(1, p + 1) for j in range(i, p + 1))
    sy = ", ".join(f"sum((x{i} - m{i}) * (y - my)) AS s{i}y" for i in range(1, p + 1))
    sym = {k: v if k[0] <= k[1] else s[(k[1], k[0])] for k, v in s.items()}
    mat = [[sym[(i, j)] for j in range(1, p + 1)] for i in range(1, p + 1)]
    if p == 2:
        det = f"({mat[0][0]} * {mat[1][1]} - {mat[0][1]} * {mat[1][0]})"
        b = [f"(s1y * {mat[1][1]} - {mat[0][1]} * s2y) / {det}", f"({mat[0][0]} * s2y - {mat[1][0]} * s1y) / {det}"]
    else:
        det = _det3(mat)
        b = []
        for k in range(3):
            rep = [[f"s{i + 1}y" if j == k else mat[i][j] for j in range(3)] for i in range(3)]
            b.append(f"{_det3(rep)} / {det}")
    phis = ", ".join(f"{b[k]} AS phi{k + 1}" for k in range(p))
    means = ", ".join(f"avg(x{k}) AS m{k}" for k in range(1, p + 1))
    fitted = " + ".join(f"phi{k} * x{k}" for k in range(1, p + 1))
    phi_sum = " + ".join(f"phi{k}" for k in range(1, p + 1))
    nulls = "" if p == 3 else ", NULL::DOUBLE AS phi3"
    return f"""
f{p} AS (SELECT * FROM lagged WHERE x{p} IS NOT NULL),
mm{p} AS (SELECT country, avg(y) AS my, {means} FROM f{p} GROUP BY country),
ss{p} AS (SELECT country, any_value(n) AS n, {sums}, {sy} FROM f{p} JOIN mm{p} USING (country) GROUP BY country),
bb{p} AS (SELECT country, n, {det} AS det, {phis} FROM ss{p} WHERE n - {p} > {p + 1}),
cc{p} AS (SELECT bb{p}.*, my - ({" + ".join(f"phi{k} * m{k}" for k in range(1, p + 1))}) AS c
          FROM bb{p} JOIN mm{p} USING (country) WHERE det <> 0),
ar{p} AS (SELECT cc{p}.country, {p} AS p, c AS const, {", ".join(f"phi{k}" for k in range(1, p + 1))}{nulls},
                 CASE WHEN 1 - ({phi_sum}) <> 0 THEN c / (1 - ({phi_sum})) END AS mean,
                 sum(pow(y - (c + {fitted}), 2)) / (any_value(cc{p}.n) - {p}) AS sigma2
          FROM cc{p} JOIN f{p} USING (country)
          GROUP BY cc{p}.country, c, {", ".join(f"phi{k}" for k in range(1, p + 1))})"""


AR_LAGS = f"""{SERIES},
lagged AS (SELECT country, queries AS y, lag(queries, 1) OVER w AS x1, lag(queries, 2) OVER w AS x2,
                  lag(queries, 3) OVER w AS x3, count(*) OVER (PARTITION BY country) AS n
           FROM series WINDOW w AS (PARTITION BY country ORDER BY day))"""

AR_FITS_SQL = f"""WITH {AR_LAGS}, {_ar_order(2)}, {_ar_order(3)}
SELECT country, CAST(p AS INTEGER) AS p, const, phi1, phi2, phi3, mean, sigma2 FROM ar2
UNION ALL SELECT country, CAST(p AS INTEGER), const, phi1, phi2, phi3, mean, sigma2 FROM ar3"""

SERIES_SUMMARY_SQL = f"""WITH {AR_LAGS}, {_ar_order(2)},
base AS (SELECT country, count(*) AS days, avg(queries) AS mean,
                avg(queries) FILTER (WHERE isodow(day) >= 6) AS we, avg(queries) FILTER (WHERE isodow(day) < 6) AS wd
         FROM series GROUP BY country),
acf AS (SELECT * FROM ({AUTOCORRELATION_SQL}) a)
SELECT b.country, b.days, b.mean, CASE WHEN b.wd <> 0 THEN b.we / b.wd END AS weekend_lift,
       a.acf AS acf1, r.const, r.phi1, r.phi2
FROM base b LEFT JOIN acf a ON a.country = b.country AND a.lag = 1 LEFT JOIN ar2 r ON r.country = b.country"""

# Partial autocorrelation: Durbin-Levinson recursion over each series'
# autocorrelations r_0..r_K (list position k + 1 holds r_k).
PARTIAL_AUTOCORRELATION_SQL = f"""
WITH RECURSIVE a AS (SELECT * FROM ({AUTOCORRELATION_SQL}) t),
r AS (SELECT country, list(acf ORDER BY lag) AS rl, max(lag) AS kmax FROM a GROUP BY country),
n AS (SELECT country, count(*) AS n FROM (SELECT DISTINCT country, day FROM ({SERIES_VALUES_SQL}) s) d GROUP BY country),
dl(country, k, kmax, rl, phi, pkk) AS (
  SELECT country, 1, kmax, rl, [rl[2]], rl[2] FROM r WHERE kmax >= 1
  UNION ALL
  SELECT country, k + 1, kmax, rl,
         list_concat(list_transform(range(1, k + 1), lambda j: phi[j] - pk * phi[k + 1 - j]), [pk]), pk
  FROM (SELECT *, (rl[k + 2] - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * rl[k + 2 - j])))
                  / (1 - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * rl[j + 1]))) AS pk
        FROM dl WHERE k < kmax) step)
SELECT country, 0 AS lag, 1.0 AS pacf, 0.0 AS band FROM r
UNION ALL
SELECT dl.country, CAST(k AS INTEGER), pkk, 1.96 / sqrt(n.n) FROM dl JOIN n USING (country)"""

SEASON_STARTS_SQL = f"""WITH {SERIES},
l AS (SELECT country, day, year(day) - CAST(month(day) < 7 AS INTEGER) AS season,
             avg(queries) OVER (PARTITION BY country ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS level
      FROM series),
p AS (SELECT country, season, count(*) AS days, max(level) AS peak FROM l GROUP BY ALL),
d AS (SELECT p.*, (SELECT min(day) FROM l WHERE l.country = p.country AND l.season = p.season AND l.level = p.peak) AS peak_day FROM p)
SELECT country, CAST(season AS INTEGER) AS season, days, peak, peak_day,
       (SELECT min(a.day) FROM l a WHERE a.country = d.country AND a.season = d.season AND a.day <= peak_day AND NOT EXISTS (
          SELECT 1 FROM l b WHERE b.country = d.country AND b.season = d.season AND b.day BETWEEN a.day AND peak_day
                              AND b.level < peak / 2)) AS start_day
FROM d"""
