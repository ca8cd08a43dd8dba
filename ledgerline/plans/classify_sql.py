"""Deterministic classifier results stated in plain SQL (DuckDB dialect).

Parsing, folds and Gaussian naive Bayes (fit and cross-validation) are fully
determined by the ``pixel_rows`` table; the tests compare these statements with
:mod:`ledgerline.plans.classify`.
"""

_PARSED = r"""
WITH stripped AS (
    SELECT row_no, file, line,
           regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS t
    FROM pixel_rows
), split AS (
    SELECT *, list_transform(string_split(t, ','), lambda x: trim(x)) AS fields
    FROM stripped WHERE t <> ''
), checked AS (
    SELECT *, CASE WHEN len(fields) <> 37 THEN 'width'
                   WHEN NOT list_bool_and(list_transform(fields, lambda x:
                        regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) THEN 'number'
              END AS reason
    FROM split
), labelled AS (
    SELECT row_no, file, list_transform(fields[1:36], lambda x: x::DOUBLE) AS features,
           fields[37]::DOUBLE AS label
    FROM checked WHERE reason IS NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY row_no) - 1 AS rk,
              count(*) OVER (PARTITION BY label) AS n
    FROM labelled
), folds AS (
    SELECT row_no, file, features, label,
           (CASE WHEN rk < (n % 10) * (n // 10 + 1) THEN rk // (n // 10 + 1)
                 ELSE (n % 10) + (rk - (n % 10) * (n // 10 + 1)) // (n // 10) END)::INTEGER AS fold
    FROM ranked
)
"""

PARSE_PIXEL_ROWS_SQL = _PARSED + """
SELECT row_no, file, features, label FROM labelled
"""

PIXEL_ROW_REJECTS_SQL = _PARSED + """
SELECT row_no, file, line, reason FROM checked WHERE reason IS NOT NULL
"""

STRATIFIED_FOLDS_SQL = _PARSED + """
SELECT row_no, label, fold FROM folds
"""

GAUSSIAN_NB_FIT_SQL = _PARSED + """
, x AS (SELECT label, unnest(features) AS v, unnest(generate_series(1, 36)) AS i FROM labelled)
, per AS (SELECT label, i, count(*) AS n, avg(v) AS m, var_pop(v) AS vp FROM x GROUP BY label, i)
, eps AS (SELECT max(vp) * 1e-9 AS e FROM (SELECT i, var_pop(v) AS vp FROM x GROUP BY i))
, tot AS (SELECT count(*) AS total FROM labelled)
SELECT label, any_value(n)::BIGINT AS rows, any_value(n) / any_value(total) AS prior,
       list(m ORDER BY i) AS mean, list(vp + e ORDER BY i) AS variance
FROM per, eps, tot GROUP BY label
"""

GAUSSIAN_NB_CV_SQL = _PARSED + """
, x AS (SELECT row_no, fold, label, unnest(features) AS v, unnest(generate_series(1, 36)) AS i FROM folds)
, fl AS (SELECT DISTINCT fold AS f FROM folds)
, train AS (SELECT fl.f, x.label, x.i, x.v FROM fl JOIN x ON x.fold <> fl.f)
, per AS (SELECT f, label, i, count(*) AS n, avg(v) AS m, var_pop(v) AS vp FROM train GROUP BY f, label, i)
, eps AS (SELECT f, max(vp) * 1e-9 AS e FROM (SELECT f, i, var_pop(v) AS vp FROM train GROUP BY f, i) GROUP BY f)
, cnt AS (SELECT f, label, any_value(n) AS n FROM per GROUP BY f, label)
, tot AS (SELECT f, sum(n) AS total FROM cnt GROUP BY f)
, model AS (
    SELECT per.f, per.label, per.i, per.m, per.vp + eps.e AS var, ln(cnt.n / tot.total) AS lp
    FROM per JOIN eps USING (f) JOIN cnt USING (f, label) JOIN tot USING (f)
)
, scores AS (
    SELECT x.row_no, x.fold, x.label AS truth, model.label AS cand,
           any_value(model.lp) + sum(-0.5 * ln(2 * pi()) - 0.5 * ln(model.var)
                                     - (x.v - model.m) ^ 2 / (2 * model.var)) AS score
    FROM x JOIN model ON model.f = x.fold AND model.i = x.i
    GROUP BY x.row_no, x.fold, x.label, model.label
)
, pred AS (
    SELECT row_no, fold, truth, first(cand ORDER BY score DESC, cand ASC) AS prediction
    FROM scores GROUP BY row_no, fold, truth
)
SELECT fold, count(*) AS rows, avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pred GROUP BY fold
"""
