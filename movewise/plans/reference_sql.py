"""Reference SQL (DuckDB dialect) stating what the jobs return, used as independent checks.

Each constant is a complete query over the input tables registered as views
under their own names.  The statements are deliberately brute force (one
request at a time, no signature folding, no blocking), so they check the
distributed jobs rather than repeat them.  Doubles are compared after
rounding by the tests.
"""

from __future__ import annotations

#: Non-score catalog rows with list columns split ('|' if present, else ',').
CATALOG_CTE = """
cat_all AS (
  SELECT position, feature, name, label, type, direction, scale, bands,
         CASE WHEN ticks IS NULL THEN NULL
              WHEN contains(ticks, '|') THEN string_split(ticks, '|') ELSE string_split(ticks, ',') END AS tick_text,
         CASE WHEN options IS NULL THEN NULL
              WHEN contains(options, '|') THEN string_split(options, '|') ELSE string_split(options, ',') END AS opts,
         color_scale, color_scale_rev,
         position = (SELECT max(position) FROM feature_catalog) AS is_score
  FROM feature_catalog
),
cat AS (SELECT * FROM cat_all WHERE NOT is_score)
"""

#: One row per fips, NaN as NULL.
AREAS_CTE = """
areas AS (
  SELECT fips, any_value(name) AS name,
         any_value(CASE WHEN isnan(median_income) THEN NULL ELSE median_income END) AS median_income,
         any_value(CASE WHEN isnan(unemployment) THEN NULL ELSE unemployment END) AS unemployment,
         any_value(CASE WHEN isnan(population) THEN NULL ELSE population END) AS population,
         any_value(CASE WHEN isnan(home_value) THEN NULL ELSE home_value END) AS home_value,
         any_value(CASE WHEN isnan(leaning) THEN NULL ELSE leaning END) AS leaning,
         any_value(CASE WHEN isnan(commute) THEN NULL ELSE commute END) AS commute,
         any_value(CASE WHEN isnan(broadband) THEN NULL ELSE broadband END) AS broadband,
         any_value(CASE WHEN isnan(air_quality) THEN NULL ELSE air_quality END) AS air_quality,
         any_value(CASE WHEN isnan(sunny_days) THEN NULL ELSE sunny_days END) AS sunny_days
  FROM area_features GROUP BY fips
),
along AS (
  UNPIVOT areas ON median_income, unemployment, population, home_value, leaning, commute, broadband,
                   air_quality, sunny_days INTO NAME feature VALUE x
)
"""

PAD = "CASE WHEN length({c}) < 5 THEN lpad({c}, 5, '0') ELSE {c} END"

POSTAL_CTE = f"""
links AS (SELECT {PAD.format(c='zip')} AS zip, county, fips, line_no FROM postal_links),
codes AS (SELECT DISTINCT zip FROM links)
"""

#: Request status as the intake job defines it.
STATUS_CTE = f"""
req AS (
  SELECT request_id, any_value(zip) AS raw_zip, any_value(county_choice) AS county_choice,
         any_value(income) AS raw_income, any_value(k) AS raw_k, any_value(picks) AS picks,
         any_value(targets) AS targets
  FROM requests GROUP BY request_id
),
r AS (
  SELECT request_id, {PAD.format(c='raw_zip')} AS zip, county_choice, coalesce(raw_income, 80000) AS income,
         coalesce(raw_k, 5) AS k, picks, targets
  FROM req
),
pf AS (
  SELECT r.request_id, r.targets, p.pick, p.pos,
         coalesce((SELECT min(c.feature) FROM cat c WHERE c.name = p.pick),
                  (SELECT min(c.feature) FROM cat c WHERE c.feature = p.pick)) AS feature
  FROM r, (SELECT unnest(r.picks) AS pick, generate_subscripts(r.picks, 1) AS pos) p
),
flags AS (
  SELECT pf.request_id,
         bool_or(pf.feature IS NULL) AS bad_feature,
         bool_or(c.direction = 'user' AND (
            (list_filter(pf.targets, lambda t: t.feature = pf.feature)[1].value_label IS NOT NULL AND
             (c.opts IS NULL OR NOT list_contains(c.opts, list_filter(pf.targets, lambda t: t.feature = pf.feature)[1].value_label)))
            OR coalesce(c.scale = 'log' AND list_filter(pf.targets, lambda t: t.feature = pf.feature)[1].value_num <= 0, false)
         )) AS bad_target
  FROM pf LEFT JOIN cat c ON c.feature = pf.feature
  GROUP BY pf.request_id
),
status AS (
  SELECT r.request_id, r.zip, r.income, r.k,
         CASE WHEN r.zip IS NULL OR length(r.zip) <> 5 THEN 'bad_zip'
              WHEN r.zip NOT IN (SELECT zip FROM codes) THEN 'not_found'
              WHEN r.income < 0 OR r.income > 1000000 THEN 'bad_income'
              WHEN r.k < 0 THEN 'bad_k'
              WHEN len(r.picks) = 0 THEN 'no_features'
              WHEN f.bad_feature THEN 'bad_feature'
              WHEN coalesce(f.bad_target, false) THEN 'bad_target'
              ELSE 'ok' END AS status
  FROM r LEFT JOIN flags f USING (request_id)
)
"""

REQUEST_STATUS = f"""
WITH {CATALOG_CTE}, {POSTAL_CTE}, {STATUS_CTE}
SELECT request_id, zip, CAST(income AS BIGINT) AS income, CAST(k AS INTEGER) AS k, status FROM status
"""

ORIGINS_CTE = """
matches AS (
  SELECT r.request_id, r.zip, r.county_choice, count(l.line_no) AS match_count,
         arg_min(l.fips, l.line_no) AS first_fips, arg_min(l.county, l.line_no) AS first_county,
         arg_min(l.fips, l.line_no) FILTER (WHERE l.county = r.county_choice) AS chosen_fips
  FROM r LEFT JOIN links l ON l.zip = r.zip
  GROUP BY r.request_id, r.zip, r.county_choice
),
origins AS (
  SELECT request_id, zip,
         CASE WHEN zip IS NULL OR length(zip) <> 5 THEN 0 ELSE match_count END AS match_count,
         CASE WHEN zip IS NULL OR length(zip) <> 5 THEN 'bad_zip'
              WHEN match_count = 0 THEN 'not_found'
              WHEN match_count = 1 THEN 'unique'
              WHEN chosen_fips IS NOT NULL THEN 'chosen' ELSE 'defaulted' END AS status,
         CASE WHEN zip IS NULL OR length(zip) <> 5 OR match_count = 0 THEN NULL
              WHEN match_count > 1 AND chosen_fips IS NOT NULL THEN chosen_fips ELSE first_fips END AS origin_fips,
         CASE WHEN zip IS NULL OR length(zip) <> 5 OR match_count = 0 THEN NULL
              WHEN match_count > 1 AND chosen_fips IS NOT NULL THEN county_choice ELSE first_county END AS origin_county
  FROM matches
)
"""

REQUEST_ORIGINS = f"""
WITH {CATALOG_CTE}, {POSTAL_CTE}, {STATUS_CTE}, {ORIGINS_CTE}
SELECT request_id, zip, CAST(match_count AS BIGINT) AS match_count, status, origin_fips, origin_county FROM origins
"""

PREFS_CTE = """
medians AS (SELECT feature, quantile_cont(x, 0.5) AS median FROM along GROUP BY feature),
firsts AS (
  SELECT request_id, feature, min(pos) AS pos FROM pf GROUP BY request_id, feature
),
valid_pick AS (
  SELECT request_id FROM r WHERE len(picks) > 0
  AND request_id NOT IN (SELECT request_id FROM pf WHERE feature IS NULL)
),
prefs AS (
  SELECT f.request_id,
         CAST(row_number() OVER (PARTITION BY f.request_id ORDER BY f.pos) AS INTEGER) AS priority,
         f.feature,
         count(*) OVER (PARTITION BY f.request_id) AS n,
         c.direction, c.scale, c.type, c.opts,
         r.targets
  FROM firsts f JOIN valid_pick v USING (request_id) JOIN cat c ON c.feature = f.feature JOIN r USING (request_id)
),
prefs_t AS (
  SELECT p.request_id, p.priority, p.feature, p.n, p.direction, p.scale, p.type, p.opts,
         ((0.5e0 + 2 * (p.n - p.priority + 1)) + 0.5e0 * pow(2, p.n - p.priority + 1)) / 2
           / ((0.5e0 * p.n + p.n * (p.n + 1) + pow(2, p.n) - 1) / 2) AS weight,
         CASE WHEN p.direction = 'user' AND p.type <> 'categorical'
              THEN coalesce(list_filter(p.targets, lambda t: t.feature = p.feature)[1].value_num,
                            greatest(round_even(m.median / 10000, 0) * 10000,
                                     CASE WHEN p.scale = 'log' THEN 10000e0 ELSE '-inf'::DOUBLE END)) END AS target_num,
         CASE WHEN p.direction = 'user'
              THEN coalesce(list_filter(p.targets, lambda t: t.feature = p.feature)[1].value_label, p.opts[3]) END AS target_label
  FROM prefs p LEFT JOIN medians m USING (feature)
)
"""

REQUEST_PREFERENCES = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {POSTAL_CTE}, {STATUS_CTE}, {PREFS_CTE}
SELECT request_id, priority, feature, weight, CAST(target_num AS DOUBLE) AS target_num, target_label FROM prefs_t
"""

#: Per request and area: the live score over the rows complete for the request's features.
BATCH_SCORES_CTE = """
pmode AS (
  SELECT *, CASE WHEN type = 'categorical' AND target_label IS NOT NULL THEN 'category'
                 WHEN type <> 'categorical' AND target_num IS NOT NULL AND scale = 'log' THEN 'log'
                 WHEN type <> 'categorical' AND target_num IS NOT NULL THEN 'target'
                 ELSE 'direction' END AS mode
  FROM prefs_t
),
pa AS (
  SELECT p.request_id, p.priority, p.feature, p.n, p.weight, p.mode, p.direction, p.target_num, p.target_label,
         p.opts, a.fips,
         CASE WHEN p.mode = 'log' THEN CASE WHEN a.x > 0 THEN log10(a.x) END ELSE a.x END AS v
  FROM pmode p JOIN along a ON a.feature = p.feature
),
comp AS (SELECT request_id, fips FROM pa GROUP BY request_id, fips HAVING count(v) = max(n)),
pc AS (SELECT pa.* FROM pa JOIN comp USING (request_id, fips)),
st AS (
  SELECT request_id, feature, min(v) AS lo,
         CASE WHEN max(v) = min(v) THEN 1e0 ELSE max(v) - min(v) END AS den
  FROM pc GROUP BY request_id, feature
),
terms AS (
  SELECT pc.request_id, pc.fips, pc.priority,
         pc.weight * CASE
           WHEN pc.mode = 'direction' AND pc.direction = 'negative' THEN 1 - (pc.v - st.lo) / st.den
           WHEN pc.mode = 'direction' THEN (pc.v - st.lo) / st.den
           WHEN pc.mode = 'category' THEN 1 - abs(
               (list_position(list_sort(list_distinct(pc.opts)), pc.target_label) - 1)
                 / CASE WHEN len(list_distinct(pc.opts)) = 1 THEN 1e0 ELSE len(list_distinct(pc.opts)) - 1e0 END
               - (pc.v - st.lo) / st.den)
           WHEN pc.mode = 'log' THEN 1 - abs((log10(pc.target_num) - st.lo) / st.den - (pc.v - st.lo) / st.den)
           ELSE 1 - abs((pc.target_num - st.lo) / st.den - (pc.v - st.lo) / st.den)
         END AS term
  FROM pc JOIN st USING (request_id, feature)
),
scored AS (
  SELECT request_id, fips, sum(term ORDER BY priority) AS score FROM terms GROUP BY request_id, fips
)
"""

TOP_MATCHES_BATCH = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {POSTAL_CTE}, {STATUS_CTE}, {ORIGINS_CTE}, {PREFS_CTE}, {BATCH_SCORES_CTE},
ok AS (
  SELECT s.request_id, s.k, o.origin_fips FROM status s JOIN origins o USING (request_id) WHERE s.status = 'ok'
),
ranked AS (
  SELECT ok.request_id, sc.fips, sc.score, ok.k,
         row_number() OVER (PARTITION BY ok.request_id ORDER BY round(sc.score, 9) DESC, sc.fips) AS rank
  FROM ok JOIN scored sc ON sc.request_id = ok.request_id
  WHERE ok.origin_fips IS NULL OR sc.fips <> ok.origin_fips
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, ranked.fips, areas.name, score
FROM ranked JOIN areas USING (fips) WHERE rank <= k
"""

CONTINUOUS_AREA_SCORES = f"""
WITH {AREAS_CTE},
complete AS (
  SELECT fips, median_income AS x1, unemployment AS x2, log10(population) AS x3 FROM areas
  WHERE median_income IS NOT NULL AND unemployment IS NOT NULL AND population > 0
),
st AS (
  SELECT min(x1) AS lo1, CASE WHEN max(x1) = min(x1) THEN 1e0 ELSE max(x1) - min(x1) END AS d1,
         min(x2) AS lo2, CASE WHEN max(x2) = min(x2) THEN 1e0 ELSE max(x2) - min(x2) END AS d2,
         min(x3) AS lo3, CASE WHEN max(x3) = min(x3) THEN 1e0 ELSE max(x3) - min(x3) END AS d3
  FROM complete
),
scored AS (
  SELECT fips,
         (21e0 / 41) * ((x1 - lo1) / d1)
         + (13e0 / 41) * (1 - (x2 - lo2) / d2)
         + (7e0 / 41) * (1 - abs((log10(100000e0) - lo3) / d3 - (x3 - lo3) / d3)) AS score
  FROM complete, st
)
"""

CONTINUOUS_SCORES = CONTINUOUS_AREA_SCORES + "SELECT fips, score FROM scored"

TOP_MATCHES_ONE = f"""
{CONTINUOUS_AREA_SCORES},
{POSTAL_CTE},
origin AS (SELECT arg_min(fips, line_no) AS fips FROM links WHERE zip = '01001'),
ranked AS (
  SELECT s.fips, s.score, row_number() OVER (ORDER BY round(s.score, 9) DESC, s.fips) AS rank
  FROM scored s WHERE s.fips IS DISTINCT FROM (SELECT fips FROM origin)
)
SELECT CAST(rank AS INTEGER) AS rank, ranked.fips, areas.name, score FROM ranked JOIN areas USING (fips) WHERE rank <= 5
"""

AREA_FEATURES_CLEAN = f"""
WITH {AREAS_CTE}
SELECT fips, name, median_income, unemployment, population, home_value, leaning, commute, broadband,
       air_quality, sunny_days FROM areas
"""

CATALOG_PARSED = f"""
WITH {CATALOG_CTE}
SELECT position, feature, name, label, type, direction, scale, bands,
       list_transform(tick_text, lambda t: TRY_CAST(t AS BIGINT)) AS ticks, opts AS options,
       color_scale, color_scale_rev, is_score
FROM cat_all
"""

POSTAL_LINKS_PADDED = f"""
WITH {POSTAL_CTE}
SELECT zip, county, fips, line_no FROM links
"""

LATEST_AREA_NAMES = """
SELECT fips, arg_max(name, line_no) AS name FROM area_names GROUP BY fips
"""

SURVEY_RECORDS_DISTINCT = """
SELECT DISTINCT * FROM survey_records
"""

ECONOMIC_CTE = """
landings AS (
  SELECT DISTINCT state || county || tract AS fips, B19301_001E AS per_capita, B19013_001E AS household,
         B07010_001E - B07410_001E AS individual_diff, B07011_001E - B07411_001E AS median_diff, landed_at
  FROM survey_records
),
latest AS (
  SELECT * FROM landings QUALIFY row_number() OVER (PARTITION BY fips ORDER BY landed_at DESC) = 1
),
econ AS (
  SELECT fips, per_capita, household, individual_diff, median_diff, landed_at FROM latest
  WHERE per_capita IS NOT NULL AND household IS NOT NULL AND individual_diff IS NOT NULL AND median_diff IS NOT NULL
)
"""

ECONOMIC_TABLE = f"""
WITH {ECONOMIC_CTE}
SELECT fips, per_capita, household, individual_diff, median_diff FROM econ
"""

ECONOMIC_WITH_LANDING = f"""
WITH {ECONOMIC_CTE}
SELECT fips, per_capita, household, individual_diff, median_diff, landed_at FROM econ
"""

TRIM_CTE = """
q AS (
  SELECT quantile_cont(per_capita, 0.02) AS a1, quantile_cont(per_capita, 0.98) AS b1,
         quantile_cont(household, 0.02) AS a2, quantile_cont(household, 0.98) AS b2,
         quantile_cont(individual_diff, 0.02) AS a3, quantile_cont(individual_diff, 0.98) AS b3,
         quantile_cont(median_diff, 0.02) AS a4, quantile_cont(median_diff, 0.98) AS b4
  FROM econ
),
kept AS (
  SELECT e.* FROM econ e, q
  WHERE per_capita BETWEEN a1 - (b1 - a1) AND b1 + (b1 - a1)
    AND household BETWEEN a2 - (b2 - a2) AND b2 + (b2 - a2)
    AND individual_diff BETWEEN a3 - (b3 - a3) AND b3 + (b3 - a3)
    AND median_diff BETWEEN a4 - (b4 - a4) AND b4 + (b4 - a4)
),
ms AS (
  SELECT avg(per_capita) AS m1, coalesce(nullif(stddev_pop(per_capita), 0), 1) AS s1,
         avg(household) AS m2, coalesce(nullif(stddev_pop(household), 0), 1) AS s2,
         avg(individual_diff) AS m3, coalesce(nullif(stddev_pop(individual_diff), 0), 1) AS s3,
         avg(median_diff) AS m4, coalesce(nullif(stddev_pop(median_diff), 0), 1) AS s4
  FROM kept
),
std AS (
  SELECT fips, (per_capita - m1) / s1 AS per_capita, (household - m2) / s2 AS household,
         (individual_diff - m3) / s3 AS individual_diff, (median_diff - m4) / s4 AS median_diff
  FROM kept, ms
)
"""

TRIMMED_ECONOMIC = f"""
WITH {ECONOMIC_CTE}, {TRIM_CTE}
SELECT fips, per_capita, household, individual_diff, median_diff FROM kept
"""

STANDARDIZED_ECONOMIC = f"""
WITH {ECONOMIC_CTE}, {TRIM_CTE}
SELECT fips, per_capita, household, individual_diff, median_diff FROM std
"""

ORIGIN_DELTAS = f"""
WITH {ECONOMIC_CTE}, {POSTAL_CTE},
origin AS (SELECT arg_min(fips, line_no) AS fips FROM links WHERE zip = '01001'),
o AS (SELECT e.* FROM econ e WHERE e.fips = (SELECT fips FROM origin))
SELECT e.fips, e.per_capita - o.per_capita AS per_capita, e.household - o.household AS household,
       e.individual_diff - o.individual_diff AS individual_diff, e.median_diff - o.median_diff AS median_diff
FROM econ e, o WHERE e.fips <> o.fips
"""

COUNTY_CALINSKI_HARABASZ = f"""
WITH {ECONOMIC_CTE}, {TRIM_CTE},
g AS (SELECT substr(fips, 1, 5) AS grp, * FROM std),
c AS (SELECT avg(per_capita) AS o1, avg(household) AS o2, avg(individual_diff) AS o3, avg(median_diff) AS o4,
             count(*) AS n, count(DISTINCT grp) AS k FROM g),
gm AS (SELECT grp, count(*) AS nj, avg(per_capita) AS c1, avg(household) AS c2, avg(individual_diff) AS c3,
              avg(median_diff) AS c4 FROM g GROUP BY grp),
w AS (SELECT sum(pow(g.per_capita - c1, 2) + pow(g.household - c2, 2) + pow(g.individual_diff - c3, 2)
                 + pow(g.median_diff - c4, 2)) AS w FROM g JOIN gm USING (grp)),
b AS (SELECT sum(nj * (pow(c1 - o1, 2) + pow(c2 - o2, 2) + pow(c3 - o3, 2) + pow(c4 - o4, 2))) AS b FROM gm, c)
SELECT CAST(n AS BIGINT) AS n_points, CAST(k AS BIGINT) AS n_groups,
       CASE WHEN k < 2 OR n = k THEN NULL WHEN w = 0 THEN 1e0 ELSE (b / (k - 1)) / (w / (n - k)) END AS ch_index
FROM c, w, b
"""

COUNTY_DAVIES_BOULDIN = f"""
WITH {ECONOMIC_CTE}, {TRIM_CTE},
g AS (SELECT substr(fips, 1, 5) AS grp, * FROM std),
gm AS (SELECT grp, avg(per_capita) AS c1, avg(household) AS c2, avg(individual_diff) AS c3,
              avg(median_diff) AS c4 FROM g GROUP BY grp),
sj AS (SELECT grp, avg(sqrt(pow(g.per_capita - c1, 2) + pow(g.household - c2, 2) + pow(g.individual_diff - c3, 2)
                 + pow(g.median_diff - c4, 2))) AS s FROM g JOIN gm USING (grp) GROUP BY grp),
gs AS (SELECT * FROM gm JOIN sj USING (grp)),
r AS (
  SELECT a.grp, max(CASE WHEN d = 0 THEN 0 ELSE (a.s + b.s) / d END) AS r
  FROM gs a JOIN gs b ON a.grp <> b.grp,
       LATERAL (SELECT sqrt(pow(a.c1 - b.c1, 2) + pow(a.c2 - b.c2, 2) + pow(a.c3 - b.c3, 2) + pow(a.c4 - b.c4, 2)) AS d)
  GROUP BY a.grp
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM g) AS n_points, (SELECT CAST(count(*) AS BIGINT) FROM gm) AS n_groups,
       CASE WHEN (SELECT count(*) FROM gm) < 2 THEN NULL ELSE (SELECT avg(r) FROM r) END AS db_index
"""

COUNTY_SILHOUETTE = f"""
WITH {ECONOMIC_CTE}, {TRIM_CTE},
g AS (SELECT substr(fips, 1, 5) AS grp, * FROM std),
sizes AS (SELECT grp, count(*) AS nj FROM g GROUP BY grp),
d AS (
  SELECT a.fips, a.grp AS own, b.grp AS other,
         sum(sqrt(pow(a.per_capita - b.per_capita, 2) + pow(a.household - b.household, 2)
                  + pow(a.individual_diff - b.individual_diff, 2) + pow(a.median_diff - b.median_diff, 2))) AS total
  FROM g a JOIN g b ON a.fips <> b.fips GROUP BY a.fips, a.grp, b.grp
),
ab AS (
  SELECT d.fips, d.own,
         max(CASE WHEN d.other = d.own THEN d.total / (s.nj - 1) END) AS a,
         min(CASE WHEN d.other <> d.own THEN d.total / s.nj END) AS b
  FROM d JOIN sizes s ON s.grp = d.other GROUP BY d.fips, d.own
),
pts AS (
  SELECT g.fips, CASE WHEN sz.nj = 1 THEN 0e0 WHEN ab.a = 0 AND ab.b = 0 THEN 0e0
                     ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
  FROM g JOIN sizes sz USING (grp) LEFT JOIN ab USING (fips)
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM g) AS n_points, (SELECT CAST(count(*) AS BIGINT) FROM sizes) AS n_groups,
       CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE (SELECT avg(s) FROM pts) END AS silhouette
"""

FEATURE_STATS = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}
SELECT c.feature, CAST(count(a.x) AS BIGINT) AS n, min(a.x) AS min, max(a.x) AS max,
       quantile_cont(a.x, 0.5) AS median, quantile_cont(a.x, 0.1) AS p10, quantile_cont(a.x, 0.9) AS p90,
       quantile_cont(a.x, 0.99) AS p99
FROM cat c LEFT JOIN along a ON a.feature = c.feature GROUP BY c.feature
"""

SUMMARY_CTE = """
summary AS (
  SELECT c.feature, c.type, c.tick_text, count(a.x) AS n, min(a.x) AS mn, max(a.x) AS mx,
         quantile_cont(a.x, 0.1) AS p10, quantile_cont(a.x, 0.9) AS p90
  FROM cat c LEFT JOIN along a ON a.feature = c.feature GROUP BY c.feature, c.type, c.tick_text
),
axes AS (
  SELECT *,
    CASE WHEN n = 0 THEN NULL WHEN mn >= 0 AND mx <= 1 THEN 'fixed' WHEN mn >= 0 AND mx <= 100 THEN 'fixed'
         WHEN mn <= 0 THEN 'linear' WHEN log10(mx) - log10(mn) < 2 THEN 'linear' ELSE 'log' END AS axis_mode,
    CASE WHEN n = 0 THEN NULL WHEN mn >= 0 AND mx <= 100 THEN 0e0
         WHEN mn <= 0 OR log10(mx) - log10(mn) < 2 THEN mn ELSE log10(mn) END AS axis_start,
    CASE WHEN n = 0 THEN NULL WHEN mn >= 0 AND mx <= 1 THEN 1e0 WHEN mn >= 0 AND mx <= 100 THEN 100e0
         WHEN mn <= 0 OR log10(mx) - log10(mn) < 2 THEN mx ELSE log10(mx) END AS axis_end
  FROM summary
)
"""

ROBUST_RANGES = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {SUMMARY_CTE}
SELECT feature, CASE WHEN n > 0 THEN greatest(mn, 2.5e0 * p10 - 1.5e0 * p90) END AS lo,
       CASE WHEN n > 0 THEN least(mx, 2.5e0 * p90 - 1.5e0 * p10) END AS hi
FROM summary
"""

FEATURE_AXES = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {SUMMARY_CTE}
SELECT feature, axis_mode, axis_start, axis_end FROM axes
"""

TARGET_RANGES = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}
SELECT c.feature, 0e0 AS lo, ceil(quantile_cont(a.x, 0.99) / 10000) * 10000e0 AS hi,
       round_even(quantile_cont(a.x, 0.5) / 10000, 0) * 10000e0 AS default_value
FROM cat c LEFT JOIN along a ON a.feature = c.feature
WHERE c.direction = 'user' AND c.type <> 'categorical'
GROUP BY c.feature
"""

FEATURE_HISTOGRAMS = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {SUMMARY_CTE},
ax AS (SELECT *, CASE WHEN axis_start = axis_end THEN 1 ELSE 20 END AS bins FROM axes WHERE n > 0),
ax2 AS (SELECT *, (axis_end - axis_start) / bins AS width FROM ax),
binned AS (
  SELECT ax2.feature,
         CASE WHEN width = 0 THEN 1
              ELSE least(bins, CAST(floor(((CASE WHEN axis_mode = 'log' THEN log10(a.x) ELSE a.x END) - axis_start) / width) AS BIGINT) + 1) END AS bin
  FROM ax2 JOIN along a ON a.feature = ax2.feature
),
counts AS (SELECT feature, bin, count(*) AS cnt FROM binned GROUP BY ALL),
grid AS (SELECT ax2.*, unnest(range(1, bins + 1)) AS bin FROM ax2)
SELECT grid.feature, CAST(grid.bin AS INTEGER) AS bin, axis_start + (grid.bin - 1) * width AS lo,
       axis_start + grid.bin * width AS hi, CAST(coalesce(cnt, 0) AS BIGINT) AS n,
       100e0 * coalesce(cnt, 0) / n AS pct
FROM grid LEFT JOIN counts USING (feature, bin)
"""

DIRECTIONAL_SCORES = f"""
WITH {CATALOG_CTE}, {AREAS_CTE},
st AS (SELECT feature, min(x) AS lo, CASE WHEN max(x) = min(x) THEN 1e0 ELSE max(x) - min(x) END AS den
       FROM along GROUP BY feature)
SELECT a.fips, a.feature,
       CASE WHEN c.direction = 'negative' THEN 1 - (a.x - lo) / den ELSE (a.x - lo) / den END AS score
FROM along a JOIN cat c ON c.feature = a.feature JOIN st ON st.feature = a.feature
WHERE c.direction IN ('positive', 'negative')
"""

FIXED_BANDS = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}
SELECT a.fips, a.feature,
       CAST(1 + len(list_filter(list_transform(c.tick_text, lambda t: CAST(t AS DOUBLE)),
            lambda t: t < a.x * CASE WHEN c.direction = 'negative' THEN -1 ELSE 1 END)) AS INTEGER) AS band
FROM along a JOIN cat c ON c.feature = a.feature WHERE c.tick_text IS NOT NULL
"""

OPTION_CODES = f"""
WITH {CATALOG_CTE},
exploded AS (
  SELECT feature, opts, unnest(opts) AS label, generate_subscripts(opts, 1) - 1 AS idx FROM cat_all
  WHERE opts IS NOT NULL
)
SELECT feature, label, CAST(min(idx) AS INTEGER) AS declared_idx,
       CAST(list_position(list_sort(list_distinct(any_value(opts))), label) - 1 AS INTEGER) AS sorted_idx,
       CASE WHEN len(list_distinct(any_value(opts))) = 1 THEN 0e0
            ELSE (list_position(list_sort(list_distinct(any_value(opts))), label) - 1)
                 / (len(list_distinct(any_value(opts))) - 1e0) END AS scaled
FROM exploded GROUP BY feature, label
"""

POSTAL_CODE_CHOICES = f"""
WITH {POSTAL_CTE},
firsts AS (SELECT zip, county, min(line_no) AS first_line FROM links GROUP BY zip, county)
SELECT l.zip, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT l.fips) AS BIGINT) AS n_areas,
       (SELECT list(f.county ORDER BY f.first_line) FROM firsts f WHERE f.zip = l.zip) AS choices,
       arg_min(l.county, l.line_no) AS default_county, arg_min(l.fips, l.line_no) AS default_fips
FROM links l GROUP BY l.zip
"""

QUANTILE_BANDS = f"""
WITH {CATALOG_CTE}, {AREAS_CTE},
v AS (
  SELECT a.fips, a.feature, a.x * CASE WHEN c.direction = 'negative' THEN -1 ELSE 1 END AS v, c.bands
  FROM along a JOIN cat c ON c.feature = a.feature WHERE c.tick_text IS NULL AND c.bands IS NOT NULL
),
sorted AS (SELECT feature, list_sort(list(v)) AS vals, any_value(bands) AS b FROM v GROUP BY feature),
edges AS (
  SELECT feature, list_transform(range(1, b), lambda i: vals[CAST(floor((len(vals) - 1) * i / b) AS BIGINT) + 1] + ((len(vals) - 1) * i / b - floor((len(vals) - 1) * i / b)) * (vals[CAST(ceil((len(vals) - 1) * i / b) AS BIGINT) + 1] - vals[CAST(floor((len(vals) - 1) * i / b) AS BIGINT) + 1])) AS e FROM sorted
)
SELECT v.fips, v.feature, CAST(1 + len(list_filter(e, lambda q: q < v.v)) AS INTEGER) AS band
FROM v JOIN edges USING (feature)
"""

TARGET_SCORES = f"""
WITH {AREAS_CTE},
pop AS (SELECT fips, log10(population) AS v FROM areas WHERE population > 0),
pst AS (SELECT min(v) AS lo, CASE WHEN max(v) = min(v) THEN 1e0 ELSE max(v) - min(v) END AS den FROM pop),
home AS (SELECT fips, home_value AS v FROM areas WHERE home_value IS NOT NULL),
hst AS (SELECT min(v) AS lo, CASE WHEN max(v) = min(v) THEN 1e0 ELSE max(v) - min(v) END AS den FROM home),
lean AS (SELECT fips, leaning AS v FROM areas WHERE leaning IS NOT NULL),
lst AS (SELECT min(v) AS lo, CASE WHEN max(v) = min(v) THEN 1e0 ELSE max(v) - min(v) END AS den FROM lean),
lab AS (
  SELECT (list_position(list_sort(list_distinct(opts)), 'Very low') - 1)
         / CASE WHEN len(list_distinct(opts)) = 1 THEN 1e0 ELSE len(list_distinct(opts)) - 1e0 END AS t
  FROM (SELECT CASE WHEN contains(options, '|') THEN string_split(options, '|') ELSE string_split(options, ',') END AS opts
        FROM feature_catalog WHERE feature = 'leaning')
)
SELECT fips, 'population' AS feature, 1 - abs((log10(10000e0) - lo) / den - (v - lo) / den) AS score FROM pop, pst
UNION ALL
SELECT fips, 'home_value', 1 - abs((250000e0 - lo) / den - (v - lo) / den) FROM home, hst
UNION ALL
SELECT fips, 'leaning', 1 - abs(t - (v - lo) / den) FROM lean, lst, lab
"""

BANDED_SCORES = f"""
WITH {CATALOG_CTE}, {AREAS_CTE},
complete AS (
  SELECT fips, median_income AS x1, -unemployment AS x2, population AS x3 FROM areas
  WHERE median_income IS NOT NULL AND unemployment IS NOT NULL AND population IS NOT NULL
),
e AS (
  SELECT quantile_cont(x1, [0.2, 0.4, 0.6, 0.8]) AS e1, quantile_cont(x2, [0.25, 0.5, 0.75]) AS e2 FROM complete
),
b AS (
  SELECT fips, 1 + len(list_filter(e1, lambda q: q < x1)) AS b1, 1 + len(list_filter(e2, lambda q: q < x2)) AS b2,
         1 + len(list_filter([1000e0, 10000e0, 50000e0, 200000e0], lambda q: q < x3)) AS b3
  FROM complete, e
)
SELECT fips, ((21e0 / 41) * b1 + (13e0 / 41) * b2 + (7e0 / 41) * (5 - abs(3 + 1 - b3) * 5e0 / 5)) / 5 AS score FROM b
"""

CATALOG_PROBLEMS = f"""
WITH {CATALOG_CTE},
checks AS (
  SELECT feature,
    direction IS NULL OR direction NOT IN ('positive', 'negative', 'user') AS bad_direction,
    tick_text IS NOT NULL AND (
      NOT list_bool_and(list_transform(tick_text, lambda t: regexp_full_match(t, '\\s*[+-]?[0-9]+\\s*')))
      OR EXISTS (SELECT 1 FROM range(2, len(tick_text) + 1) r(i)
                 WHERE NOT (TRY_CAST(tick_text[i] AS BIGINT) > TRY_CAST(tick_text[i - 1] AS BIGINT)))) AS bad_ticks,
    tick_text IS NOT NULL AND (bands IS NULL OR bands <> len(tick_text) + 1) AS ticks_vs_bands,
    opts IS NOT NULL AND (bands IS NULL OR bands <> len(opts)) AS options_vs_bands,
    direction = 'user' AND opts IS NOT NULL AND len(opts) < 3 AS no_default,
    bands IS NULL AS no_bands
  FROM cat
)
UNPIVOT (SELECT * FROM checks) ON bad_direction, bad_ticks, ticks_vs_bands, options_vs_bands, no_default, no_bands
INTO NAME problem VALUE hit
"""

CATALOG_PROBLEMS = f"SELECT feature, problem FROM ({CATALOG_PROBLEMS}) WHERE hit"

AREA_SHAPE_SUMMARY = """
WITH parsed AS (
  SELECT shape_id, layer, name, geometry_type, TRY_CAST(geometry AS JSON) AS g FROM area_shapes
),
typed AS (
  SELECT *, json_extract_string(g, '$.type') AS t FROM parsed
),
polys AS (
  SELECT *,
    CASE WHEN t = geometry_type AND t = 'Polygon' THEN [TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][])]
         WHEN t = geometry_type AND t = 'MultiPolygon' THEN TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][][])
    END AS p
  FROM typed
),
flat AS (SELECT *, flatten(p) AS rings FROM polys),
pts AS (SELECT *, flatten(rings) AS points FROM flat)
SELECT shape_id, layer, name, geometry_type,
       CAST(len(p) AS INTEGER) AS n_polygons, CAST(len(rings) AS INTEGER) AS n_rings, CAST(len(points) AS INTEGER) AS n_points,
       list_min(list_transform(points, lambda q: q[1])) AS min_lon, list_max(list_transform(points, lambda q: q[1])) AS max_lon,
       list_min(list_transform(points, lambda q: q[2])) AS min_lat, list_max(list_transform(points, lambda q: q[2])) AS max_lat
FROM pts
"""

AXIS_MARKERS = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {SUMMARY_CTE}, {POSTAL_CTE},
origin AS (SELECT arg_min(fips, line_no) AS fips FROM links WHERE zip = '01001'),
o AS (SELECT a.feature, a.x FROM along a WHERE a.fips = (SELECT fips FROM origin))
SELECT axes.feature, 'origin' AS kind, CASE WHEN axis_mode = 'log' THEN log10(o.x) ELSE o.x END AS x, CAST(NULL AS VARCHAR) AS label
FROM axes JOIN o USING (feature)
UNION ALL
SELECT axes.feature, 'tick', log10(CAST(t AS DOUBLE)),
       CASE WHEN axes.type = 'percent' THEN format('{{:.1f}}%', CAST(t AS DOUBLE))
            WHEN axes.type = 'currency' THEN '$' || format('{{:,}}', CAST(t AS BIGINT))
            ELSE format('{{:,}}', CAST(t AS BIGINT)) END
FROM axes, unnest(axes.tick_text) AS u(t) WHERE axis_mode = 'log'
"""

FEATURE_MAP_LAYER = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {SUMMARY_CTE}, {POSTAL_CTE},
origin AS (SELECT arg_min(fips, line_no) AS fips FROM links WHERE zip = '01001'),
names AS (SELECT fips, arg_max(name, line_no) AS name FROM area_names GROUP BY fips),
ranges AS (
  SELECT feature, CASE WHEN n > 0 THEN greatest(mn, 2.5e0 * p10 - 1.5e0 * p90) END AS lo,
         CASE WHEN n > 0 THEN least(mx, 2.5e0 * p90 - 1.5e0 * p10) END AS hi FROM summary
),
tracts AS (SELECT shape_id AS fips, geometry FROM area_shapes WHERE layer = 'tract')
SELECT r.feature, t.fips, nm.name, a.x AS value,
       CASE WHEN a.x IS NULL THEN NULL ELSE least(greatest(a.x, r.lo), r.hi) END AS shown,
       CASE WHEN t.fips = (SELECT fips FROM origin) THEN 'origin' ELSE 'other' END AS role, t.geometry
FROM tracts t CROSS JOIN ranges r
LEFT JOIN along a ON a.fips = t.fips AND a.feature = r.feature
LEFT JOIN names nm ON nm.fips = t.fips
"""

TOP_MATCH_DETAILS = f"""
WITH top AS ({TOP_MATCHES_BATCH}),
{CATALOG_CTE}, {AREAS_CTE}
SELECT t.request_id, t.rank, t.fips, c.position, c.label AS metric, a.x AS value,
       CASE WHEN a.x IS NULL THEN NULL
            WHEN c.type IN ('percent', 'categorical') THEN format('{{:.1f}}%', a.x * 100)
            WHEN c.type = 'currency' THEN '$' || format('{{:,.0f}}', a.x)
            ELSE format('{{:,.0f}}', a.x) END AS text
FROM top t CROSS JOIN cat c LEFT JOIN along a ON a.fips = t.fips AND a.feature = c.feature
"""

BANDED_TOP_MATCHES_BATCH = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {POSTAL_CTE}, {STATUS_CTE}, {ORIGINS_CTE}, {PREFS_CTE},
top_bands AS (SELECT max(bands) AS m FROM feature_catalog),
pa AS (
  SELECT p.request_id, p.priority, p.feature, p.n, p.weight, p.target_label, p.opts, c.bands, c.tick_text,
         a.fips, a.x * CASE WHEN p.direction = 'negative' THEN -1 ELSE 1 END AS v
  FROM prefs_t p JOIN cat c ON c.feature = p.feature JOIN along a ON a.feature = p.feature
),
comp AS (SELECT request_id, fips FROM pa GROUP BY request_id, fips HAVING count(v) = max(n)),
pc AS (SELECT pa.* FROM pa JOIN comp USING (request_id, fips)),
sorted AS (
  SELECT request_id, feature, list_sort(list(v)) AS vals, any_value(bands) AS b, any_value(tick_text) AS tick_text
  FROM pc GROUP BY request_id, feature
),
edges AS (
  SELECT request_id, feature,
         CASE WHEN tick_text IS NOT NULL THEN list_transform(tick_text, lambda t: CAST(t AS DOUBLE))
              ELSE list_transform(range(1, b), lambda i: vals[CAST(floor((len(vals) - 1) * i / b) AS BIGINT) + 1] + ((len(vals) - 1) * i / b - floor((len(vals) - 1) * i / b)) * (vals[CAST(ceil((len(vals) - 1) * i / b) AS BIGINT) + 1] - vals[CAST(floor((len(vals) - 1) * i / b) AS BIGINT) + 1])) END AS e
  FROM sorted
),
terms AS (
  SELECT pc.request_id, pc.fips, pc.priority,
         pc.weight * CASE
           WHEN pc.opts IS NOT NULL AND list_position(pc.opts, pc.target_label) IS NOT NULL
           THEN m - abs(list_position(pc.opts, pc.target_label) - (1 + len(list_filter(e, lambda q: q < pc.v)))) * m / pc.bands
           ELSE 1 + len(list_filter(e, lambda q: q < pc.v)) END AS term
  FROM pc JOIN edges USING (request_id, feature), top_bands
),
scored AS (SELECT request_id, fips, sum(term ORDER BY priority) / (SELECT m FROM top_bands) AS score FROM terms GROUP BY ALL),
ok AS (SELECT s.request_id, s.k, o.origin_fips FROM status s JOIN origins o USING (request_id) WHERE s.status = 'ok'),
ranked AS (
  SELECT ok.request_id, sc.fips, sc.score, ok.k,
         row_number() OVER (PARTITION BY ok.request_id ORDER BY round(sc.score, 9) DESC, sc.fips) AS rank
  FROM ok JOIN scored sc ON sc.request_id = ok.request_id
  WHERE ok.origin_fips IS NULL OR sc.fips <> ok.origin_fips
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, ranked.fips, areas.name, score
FROM ranked JOIN areas USING (fips) WHERE rank <= k
"""


EXPLORE_FEATURES = f"""
WITH {CATALOG_CTE}, {AREAS_CTE}, {SUMMARY_CTE}, {POSTAL_CTE},
origin AS (SELECT arg_min(fips, line_no) AS fips FROM links WHERE zip = '01001'),
o AS (SELECT a.feature, a.x FROM along a WHERE a.fips = (SELECT fips FROM origin))
SELECT axes.feature, CAST(n AS BIGINT) AS n, mn AS min, mx AS max,
       CASE WHEN n > 0 THEN greatest(mn, 2.5e0 * p10 - 1.5e0 * p90) END AS lo,
       CASE WHEN n > 0 THEN least(mx, 2.5e0 * p90 - 1.5e0 * p10) END AS hi,
       axis_mode, axis_start, axis_end, o.x AS origin_value
FROM axes LEFT JOIN o USING (feature)
"""


INTAKE_BY_CODE = f"""
WITH {CATALOG_CTE}, {POSTAL_CTE}, {STATUS_CTE},
times AS (
  SELECT request_id, any_value(session_id) AS session_id, any_value(submitted_at) AS submitted_at,
         any_value(received_at) AS received_at
  FROM requests GROUP BY request_id
)
SELECT s.zip, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(DISTINCT t.session_id) AS BIGINT) AS n_sessions,
       CAST(count(*) FILTER (WHERE s.status = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE epoch_us(t.received_at) - epoch_us(t.submitted_at) > 3600000000) AS BIGINT) AS n_late,
       min(t.submitted_at) AS first_submitted, max(t.submitted_at) AS last_submitted
FROM status s JOIN times t USING (request_id) GROUP BY s.zip
"""


#: Job name -> reference SQL.
ORACLES = {
    "scan_area_features": AREA_FEATURES_CLEAN,
    "load_catalog": CATALOG_PARSED,
    "scan_postal_links": POSTAL_LINKS_PADDED,
    "load_area_names": LATEST_AREA_NAMES,
    "scan_survey_records": SURVEY_RECORDS_DISTINCT,
    "build_economic_table": ECONOMIC_TABLE,
    "merge_survey_landings": ECONOMIC_WITH_LANDING,
    "ingest_requests": REQUEST_STATUS,
    "resolve_origins": REQUEST_ORIGINS,
    "resolve_preferences": REQUEST_PREFERENCES,
    "postal_choices": POSTAL_CODE_CHOICES,
    "intake_by_code": INTAKE_BY_CODE,
    "continuous_scores": CONTINUOUS_SCORES,
    "top_matches_one": TOP_MATCHES_ONE,
    "top_matches_batch": TOP_MATCHES_BATCH,
    "origin_deltas": ORIGIN_DELTAS,
    "trim_economic_outliers": TRIMMED_ECONOMIC,
    "standardize_economic": STANDARDIZED_ECONOMIC,
    "county_calinski_harabasz": COUNTY_CALINSKI_HARABASZ,
    "county_davies_bouldin": COUNTY_DAVIES_BOULDIN,
    "county_silhouette": COUNTY_SILHOUETTE,
    "feature_stats": FEATURE_STATS,
    "robust_ranges": ROBUST_RANGES,
    "feature_axes": FEATURE_AXES,
    "target_ranges": TARGET_RANGES,
    "feature_histograms": FEATURE_HISTOGRAMS,
    "directional_scores": DIRECTIONAL_SCORES,
    "fixed_bands": FIXED_BANDS,
    "option_codes": OPTION_CODES,
    "quantile_bands": QUANTILE_BANDS,
    "target_scores": TARGET_SCORES,
    "banded_scores": BANDED_SCORES,
    "validate_catalog": CATALOG_PROBLEMS,
    "scan_area_shapes": AREA_SHAPE_SUMMARY,
    "axis_markers": AXIS_MARKERS,
    "feature_map_layer": FEATURE_MAP_LAYER,
    "explore_features": EXPLORE_FEATURES,
    "top_match_details": TOP_MATCH_DETAILS,
    "banded_top_matches_batch": BANDED_TOP_MATCHES_BATCH,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLES)
