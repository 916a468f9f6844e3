"""The queries' results stated in plain SQL (DuckDB dialect), one constant each.

They read the raw tables as views named after the tables and restate, from
scratch, what each Spark plan computes. The test suite runs both and compares
them, which checks the distributed plans against a direct formulation. Only
queries whose result SQL can state exactly have a statement here.
"""

from __future__ import annotations

# Silver typing restated: trim U+0020 only, strict ISO dates, decimals rounded
# half up from the shortest text of the double.
SILVER_DECLARATIONS_CTE = """
sd AS (
  SELECT id,
    CASE WHEN regexp_full_match(trim(DATE_DEPOT, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(trim(DATE_DEPOT, ' ') AS DATE) END AS DATE_DEPOT,
    try_cast(try_cast(VALEUR_INITIALE AS VARCHAR) AS DECIMAL(12,2)) AS VALEUR_INITIALE,
    try_cast(try_cast(VALEUR AS VARCHAR) AS DECIMAL(12,2)) AS VALEUR,
    try_cast(try_cast(POIDS AS VARCHAR) AS DECIMAL(12,3)) AS POIDS,
    try_cast(try_cast(POIDS_INITIAL AS VARCHAR) AS DECIMAL(12,3)) AS POIDS_INITIAL,
    trim(CODE_NGP, ' ') AS CODE_NGP,
    trim(CODE_NGP_INITIAL, ' ') AS CODE_NGP_INITIAL,
    trim(PAYS, ' ') AS PAYS,
    trim(DEVISE, ' ') AS DEVISE
  FROM declarations
)"""

SILVER_PRICES_CTE = """
sp AS (
  SELECT trim(marque, ' ') AS marque, trim(modele, ' ') AS modele,
    try_cast(try_cast(prix AS VARCHAR) AS DECIMAL(10,2)) AS prix,
    upper(trim(devise, ' ')) AS devise, trim(type_prix, ' ') AS type_prix,
    trim(site_source, ' ') AS site_source, trim(url, ' ') AS url,
    CASE WHEN regexp_full_match(trim(date_scraping, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(trim(date_scraping, ' ') AS DATE) END AS date_scraping,
    trim(categorie, ' ') AS categorie
  FROM price_listings
)"""

MATCHES_CTE = """
pm AS (SELECT code, categorie, CAST(unit_grams AS INTEGER) AS unit_grams FROM product_map),
cand AS (
  SELECT d.id, pm.code AS matched_code,
    CASE WHEN substr(d.CODE_NGP_INITIAL, 1, 8) = pm.code THEN 1.0
         WHEN length(d.CODE_NGP_INITIAL) >= 6 AND substr(d.CODE_NGP_INITIAL, 1, 6) = substr(pm.code, 1, 6) THEN 0.75
         ELSE 0.5 END AS match_score
  FROM sd d JOIN pm ON length(d.CODE_NGP_INITIAL) >= 4 AND substr(d.CODE_NGP_INITIAL, 1, 4) = substr(pm.code, 1, 4)
),
best AS (
  SELECT id, matched_code, match_score FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY match_score DESC, matched_code) AS rn FROM cand
  ) WHERE rn = 1
),
matches AS (
  SELECT d.id, d.CODE_NGP_INITIAL, b.matched_code, pm.categorie, pm.unit_grams, b.match_score
  FROM sd d LEFT JOIN best b ON d.id = b.id LEFT JOIN pm ON pm.code = b.matched_code
)"""

REFERENCES_CTE = """
refs AS (
  SELECT categorie, median(prix::DOUBLE) AS prix_reference, count(*) AS listings
  FROM sp WHERE categorie IS NOT NULL AND prix > 0 GROUP BY categorie
)"""

VALUATION_CTE = """
val AS (
  SELECT d.id, d.DATE_DEPOT, d.CODE_NGP_INITIAL, d.PAYS, d.DEVISE, d.VALEUR_INITIALE, d.VALEUR,
    d.POIDS_INITIAL, m.categorie, m.match_score, r.prix_reference, fx.rate,
    CASE WHEN d.POIDS_INITIAL > 0 THEN
      d.VALEUR_INITIALE::DOUBLE * fx.rate * m.unit_grams::DOUBLE
        / (d.POIDS_INITIAL::DOUBLE * 1000.0 * r.prix_reference) END AS ratio
  FROM sd d JOIN matches m ON m.id = d.id
  LEFT JOIN refs r ON r.categorie = m.categorie
  LEFT JOIN fx_rates fx ON fx.DEVISE = d.DEVISE
),
valuation AS (
  SELECT *, CASE WHEN ratio IS NULL THEN NULL WHEN ratio < 0.8 THEN 'MINORE'
                 WHEN ratio > 1.2 THEN 'MAJORE' ELSE 'NORMAL' END AS verdict
  FROM val
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SILVER_COLUMNS = "id, DATE_DEPOT, VALEUR_INITIALE, VALEUR, POIDS, POIDS_INITIAL, CODE_NGP, CODE_NGP_INITIAL, PAYS, DEVISE"

SILVER_DECLARATIONS = _with(SILVER_DECLARATIONS_CTE) + " SELECT * FROM sd"
SILVER_PRICES = _with(SILVER_PRICES_CTE) + " SELECT * FROM sp"

CONSTRAINT_VIOLATIONS = _with(SILVER_DECLARATIONS_CTE) + """,
t AS (SELECT count(*) AS n FROM sd),
dup AS (SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM sd GROUP BY id HAVING count(*) > 1)),
r AS (
  SELECT 'id_unique' AS rule, (SELECT v FROM dup) AS v
  UNION ALL SELECT 'not_null_DATE_DEPOT', count(*) FILTER (WHERE DATE_DEPOT IS NULL) FROM sd
  UNION ALL SELECT 'not_null_VALEUR_INITIALE', count(*) FILTER (WHERE VALEUR_INITIALE IS NULL) FROM sd
  UNION ALL SELECT 'not_null_VALEUR', count(*) FILTER (WHERE VALEUR IS NULL) FROM sd
  UNION ALL SELECT 'not_null_POIDS', count(*) FILTER (WHERE POIDS IS NULL) FROM sd
  UNION ALL SELECT 'not_null_POIDS_INITIAL', count(*) FILTER (WHERE POIDS_INITIAL IS NULL) FROM sd
  UNION ALL SELECT 'not_null_CODE_NGP', count(*) FILTER (WHERE CODE_NGP IS NULL) FROM sd
  UNION ALL SELECT 'not_null_CODE_NGP_INITIAL', count(*) FILTER (WHERE CODE_NGP_INITIAL IS NULL) FROM sd
  UNION ALL SELECT 'not_null_PAYS', count(*) FILTER (WHERE PAYS IS NULL) FROM sd
  UNION ALL SELECT 'not_null_DEVISE', count(*) FILTER (WHERE DEVISE IS NULL) FROM sd
  UNION ALL SELECT 'positive_VALEUR_INITIALE', count(*) FILTER (WHERE VALEUR_INITIALE <= 0) FROM sd
  UNION ALL SELECT 'positive_VALEUR', count(*) FILTER (WHERE VALEUR <= 0) FROM sd
  UNION ALL SELECT 'positive_POIDS', count(*) FILTER (WHERE POIDS <= 0) FROM sd
  UNION ALL SELECT 'positive_POIDS_INITIAL', count(*) FILTER (WHERE POIDS_INITIAL <= 0) FROM sd
)
SELECT rule, CAST(v AS BIGINT) AS violations,
  CASE WHEN (SELECT n FROM t) > 0 THEN v * 100.0 / (SELECT n FROM t) ELSE 0.0 END AS pct
FROM r"""

DECLARATION_QUARANTINE = _with(SILVER_DECLARATIONS_CTE) + """,
ids AS (SELECT id FROM sd GROUP BY id HAVING count(*) > 1),
flags AS (
  SELECT sd.id, list_sort(list_filter([
    CASE WHEN ids.id IS NOT NULL THEN 'id_unique' END,
    CASE WHEN DATE_DEPOT IS NULL THEN 'not_null_DATE_DEPOT' END,
    CASE WHEN VALEUR_INITIALE IS NULL THEN 'not_null_VALEUR_INITIALE' END,
    CASE WHEN VALEUR IS NULL THEN 'not_null_VALEUR' END,
    CASE WHEN POIDS IS NULL THEN 'not_null_POIDS' END,
    CASE WHEN POIDS_INITIAL IS NULL THEN 'not_null_POIDS_INITIAL' END,
    CASE WHEN CODE_NGP IS NULL THEN 'not_null_CODE_NGP' END,
    CASE WHEN CODE_NGP_INITIAL IS NULL THEN 'not_null_CODE_NGP_INITIAL' END,
    CASE WHEN PAYS IS NULL THEN 'not_null_PAYS' END,
    CASE WHEN DEVISE IS NULL THEN 'not_null_DEVISE' END,
    CASE WHEN VALEUR_INITIALE <= 0 THEN 'positive_VALEUR_INITIALE' END,
    CASE WHEN VALEUR <= 0 THEN 'positive_VALEUR' END,
    CASE WHEN POIDS <= 0 THEN 'positive_POIDS' END,
    CASE WHEN POIDS_INITIAL <= 0 THEN 'positive_POIDS_INITIAL' END
  ], lambda x: x IS NOT NULL)) AS broken_rules
  FROM sd LEFT JOIN ids ON ids.id = sd.id
)
SELECT id, broken_rules FROM flags WHERE len(broken_rules) > 0"""

CURRENCY_COHERENCE = _with(SILVER_DECLARATIONS_CTE) + """
SELECT d.id, d.PAYS, d.DEVISE, c.usual_currency,
  CASE WHEN c.PAYS IS NULL THEN 'unknown_country'
       WHEN d.DEVISE = c.usual_currency THEN 'usual'
       WHEN d.DEVISE IN ('USD', 'EUR') THEN 'alternate'
       ELSE 'unexpected' END AS coherence
FROM sd d LEFT JOIN countries c ON c.PAYS = d.PAYS"""

RECLASSIFICATION_AUDIT = _with(SILVER_DECLARATIONS_CTE) + """
SELECT d.id, d.CODE_NGP_INITIAL, d.CODE_NGP, hi.family AS family_initial, hf.family AS family_final,
  CASE WHEN hi.family IS NULL OR hf.family IS NULL THEN 'unknown_code'
       WHEN d.CODE_NGP_INITIAL = d.CODE_NGP THEN 'unchanged'
       WHEN hi.family = hf.family THEN 'same_family'
       ELSE 'cross_family' END AS reclassification
FROM sd d LEFT JOIN hs_codes hi ON hi.code = d.CODE_NGP_INITIAL LEFT JOIN hs_codes hf ON hf.code = d.CODE_NGP"""

RECLASSIFICATION_FLOWS = _with(SILVER_DECLARATIONS_CTE) + """,
f AS (
  SELECT hi.family AS family_initial, hf.family AS family_final, count(*) AS declarations
  FROM sd d JOIN hs_codes hi ON hi.code = d.CODE_NGP_INITIAL JOIN hs_codes hf ON hf.code = d.CODE_NGP
  GROUP BY 1, 2
)
SELECT *, declarations / sum(declarations) OVER (PARTITION BY family_initial) AS share FROM f"""

REVALUATION_PROFILE = _with(SILVER_DECLARATIONS_CTE) + """,
c AS (
  SELECT CASE WHEN VALEUR IS NULL OR VALEUR_INITIALE IS NULL THEN 'unknown'
              WHEN VALEUR = VALEUR_INITIALE THEN 'accepted'
              WHEN VALEUR > VALEUR_INITIALE THEN 'revalued_up' ELSE 'revalued_down' END AS revaluation,
         VALEUR - VALEUR_INITIALE AS gap
  FROM sd
),
k AS (SELECT * FROM (VALUES ('accepted'), ('revalued_up'), ('revalued_down'), ('unknown')) v(revaluation)),
t AS (SELECT count(*) AS n FROM sd)
SELECT k.revaluation, CAST(count(c.revaluation) AS BIGINT) AS declarations,
  CASE WHEN (SELECT n FROM t) > 0 THEN count(c.revaluation) / (SELECT n FROM t) ELSE 0.0 END AS share,
  CASE WHEN k.revaluation = 'unknown' THEN NULL
       ELSE CAST(coalesce(sum(c.gap), 0) AS DECIMAL(23,2)) END AS value_gap
FROM k LEFT JOIN c ON c.revaluation = k.revaluation GROUP BY k.revaluation"""

WEIGHT_DISCREPANCY = _with(SILVER_DECLARATIONS_CTE) + """,
c AS (
  SELECT CASE WHEN POIDS IS NULL OR POIDS_INITIAL IS NULL THEN 'unknown'
              WHEN abs(POIDS - POIDS_INITIAL) <= abs(POIDS_INITIAL) * 0.02 + 0.005 THEN 'within'
              ELSE 'outside' END AS weight_check
  FROM sd
),
k AS (SELECT * FROM (VALUES ('within'), ('outside'), ('unknown')) v(weight_check)),
t AS (SELECT count(*) AS n FROM sd)
SELECT k.weight_check, CAST(count(c.weight_check) AS BIGINT) AS declarations,
  CASE WHEN (SELECT n FROM t) > 0 THEN count(c.weight_check) / (SELECT n FROM t) ELSE 0.0 END AS share
FROM k LEFT JOIN c ON c.weight_check = k.weight_check GROUP BY k.weight_check"""

REVALUATION_BY_CODE = _with(SILVER_DECLARATIONS_CTE) + """,
g AS (
  SELECT CODE_NGP_INITIAL, count(*) AS declarations,
    count(*) FILTER (WHERE VALEUR = VALEUR_INITIALE) AS accepted,
    count(*) FILTER (WHERE VALEUR > VALEUR_INITIALE) AS revalued_up,
    count(*) FILTER (WHERE VALEUR < VALEUR_INITIALE) AS revalued_down,
    CAST(sum(VALEUR - VALEUR_INITIALE) AS DECIMAL(23,2)) AS value_gap
  FROM sd GROUP BY CODE_NGP_INITIAL
)
SELECT CODE_NGP_INITIAL, declarations, accepted, revalued_up, revalued_down,
  CASE WHEN accepted + revalued_up + revalued_down > 0
       THEN revalued_up / (accepted + revalued_up + revalued_down) END AS up_share,
  value_gap
FROM g"""

COUNTRY_CURRENCY_MATRIX = _with(SILVER_DECLARATIONS_CTE) + """,
g AS (SELECT PAYS, DEVISE, count(*) AS declarations FROM sd GROUP BY PAYS, DEVISE)
SELECT *, declarations / sum(declarations) OVER (PARTITION BY PAYS) AS share_in_country FROM g"""

DUPLICATE_DECLARATION_GROUPS = _with(SILVER_DECLARATIONS_CTE) + """
SELECT min(id) AS first_id, list_sort(list(id)) AS ids, count(*) AS group_size
FROM sd GROUP BY DATE_DEPOT, VALEUR_INITIALE, VALEUR, POIDS, POIDS_INITIAL, CODE_NGP, CODE_NGP_INITIAL, PAYS, DEVISE
HAVING count(*) > 1"""

ASSERT_POSITIVE_DECLARED_VALUE = _with(SILVER_DECLARATIONS_CTE) + """
SELECT * FROM sd WHERE VALEUR_INITIALE IS NULL OR VALEUR_INITIALE <= 0"""

REVALUATION_HISTOGRAM = _with(SILVER_DECLARATIONS_CTE) + """,
b AS (
  SELECT CAST(least(floor(CAST(VALEUR * 100 AS BIGINT) * 20 / CAST(VALEUR_INITIALE * 100 AS BIGINT)), 60) AS INTEGER) AS bucket
  FROM sd WHERE VALEUR > 0 AND VALEUR_INITIALE > 0
),
g AS (SELECT bucket, count(*) AS declarations FROM b GROUP BY bucket)
SELECT bucket, bucket / 20.0 AS bucket_low, declarations, declarations / sum(declarations) OVER () AS share FROM g"""

DECLARATION_QUALITY_BY_MONTH = _with(SILVER_DECLARATIONS_CTE) + """
SELECT strftime(DATE_DEPOT, '%Y-%m') AS month, count(*) AS declarations,
  count(*) FILTER (WHERE VALEUR_INITIALE IS NULL OR VALEUR_INITIALE <= 0 OR VALEUR IS NULL OR VALEUR <= 0
                      OR POIDS IS NULL OR POIDS <= 0 OR POIDS_INITIAL IS NULL OR POIDS_INITIAL <= 0) AS bad_amount,
  count(*) FILTER (WHERE CODE_NGP_INITIAL IS NULL OR CODE_NGP_INITIAL NOT IN (SELECT code FROM hs_codes)) AS unknown_code,
  count(*) FILTER (WHERE PAYS IS NULL OR PAYS NOT IN (SELECT PAYS FROM countries)) AS unknown_country,
  count(*) FILTER (WHERE DEVISE IS NULL OR NOT regexp_full_match(DEVISE, '[A-Z]{3}')) AS bad_currency
FROM sd GROUP BY 1"""

PRICE_QUALITY_BY_DAY = _with(SILVER_PRICES_CTE) + """,
u AS (SELECT date_scraping, url, count(*) AS n FROM sp GROUP BY date_scraping, url)
SELECT s.date_scraping, count(*) AS rows,
  count(*) FILTER (WHERE s.url IS NULL OR NOT starts_with(s.url, 'https://shop.example')) AS invalid_urls,
  count(*) FILTER (WHERE s.prix IS NULL OR s.prix <= 0) AS invalid_prices,
  count(*) FILTER (WHERE u.n > 1) AS duplicate_urls
FROM sp s JOIN u ON u.date_scraping IS NOT DISTINCT FROM s.date_scraping AND u.url IS NOT DISTINCT FROM s.url
GROUP BY s.date_scraping"""

MATCH_KEYS = _with(SILVER_PRICES_CTE) + """
SELECT *, concat_ws('|',
  trim(regexp_replace(lower(coalesce(categorie, '')), '[^\\p{L}\\p{N}]+', ' ', 'g')),
  trim(regexp_replace(lower(coalesce(marque, '')), '[^\\p{L}\\p{N}]+', ' ', 'g')),
  trim(regexp_replace(lower(coalesce(modele, '')), '[^\\p{L}\\p{N}]+', ' ', 'g'))) AS match_key
FROM sp"""

PRODUCT_MATCHES = _with(SILVER_DECLARATIONS_CTE, MATCHES_CTE) + " SELECT * FROM matches"

REFERENCE_PRICES = _with(SILVER_PRICES_CTE, REFERENCES_CTE) + " SELECT categorie, prix_reference, listings FROM refs"

DECLARATION_VALUATION = _with(
    SILVER_DECLARATIONS_CTE, SILVER_PRICES_CTE, MATCHES_CTE, REFERENCES_CTE, VALUATION_CTE
) + " SELECT * FROM valuation"

_VALUATION = _with(SILVER_DECLARATIONS_CTE, SILVER_PRICES_CTE, MATCHES_CTE, REFERENCES_CTE, VALUATION_CTE)

RISK_BY_HS_CODE = _VALUATION + """
SELECT CODE_NGP_INITIAL, count(*) AS declarations,
  count(*) FILTER (WHERE verdict = 'MINORE') AS minore, count(*) FILTER (WHERE verdict = 'NORMAL') AS normal,
  count(*) FILTER (WHERE verdict = 'MAJORE') AS majore, count(*) FILTER (WHERE verdict IS NULL) AS unvalued,
  CASE WHEN count(verdict) > 0 THEN count(*) FILTER (WHERE verdict = 'MINORE') / count(verdict) END AS minore_share
FROM valuation GROUP BY CODE_NGP_INITIAL"""

DAILY_KPIS = _VALUATION + """
SELECT DATE_DEPOT, count(*) AS declarations,
  sum(VALEUR_INITIALE::DOUBLE * rate) AS declared_mad, sum(VALEUR::DOUBLE * rate) AS assessed_mad,
  count(*) FILTER (WHERE rate IS NULL) AS unconverted,
  count(*) FILTER (WHERE verdict = 'MINORE') AS minore, count(*) FILTER (WHERE verdict = 'NORMAL') AS normal,
  count(*) FILTER (WHERE verdict = 'MAJORE') AS majore, count(*) FILTER (WHERE verdict IS NULL) AS unvalued
FROM valuation GROUP BY DATE_DEPOT"""

VERDICT_VS_REVALUATION = _VALUATION + """,
c AS (
  SELECT coalesce(verdict, 'NONE') AS verdict,
    CASE WHEN VALEUR IS NULL OR VALEUR_INITIALE IS NULL THEN 'unknown'
         WHEN VALEUR = VALEUR_INITIALE THEN 'accepted'
         WHEN VALEUR > VALEUR_INITIALE THEN 'revalued_up' ELSE 'revalued_down' END AS revaluation,
    count(*) AS declarations
  FROM valuation GROUP BY 1, 2
)
SELECT *, declarations / sum(declarations) OVER (PARTITION BY verdict) AS share_of_verdict FROM c"""

INSPECTION_SHORTLIST = _VALUATION + """
SELECT CODE_NGP_INITIAL, rank, id, ratio, VALEUR_INITIALE, DEVISE, PAYS FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY CODE_NGP_INITIAL ORDER BY ratio, id) AS INTEGER) AS rank
  FROM valuation WHERE verdict = 'MINORE'
) WHERE rank <= 10"""

VALUATION_COVERAGE = _VALUATION + """,
c AS (
  SELECT h.family,
    CASE WHEN v.categorie IS NULL THEN 'no_match' WHEN v.prix_reference IS NULL THEN 'no_reference'
         WHEN v.rate IS NULL THEN 'no_rate' WHEN v.VALEUR_INITIALE IS NULL THEN 'bad_value'
         WHEN v.POIDS_INITIAL IS NULL OR v.POIDS_INITIAL <= 0 THEN 'bad_weight' ELSE 'valued' END AS reason,
    count(*) AS declarations
  FROM valuation v LEFT JOIN hs_codes h ON h.code = v.CODE_NGP_INITIAL GROUP BY 1, 2
)
SELECT *, declarations / sum(declarations) OVER (PARTITION BY family) AS share FROM c"""

RATIO_BY_PARTNER = _VALUATION + """
SELECT PAYS, count(*) AS valued, median(ratio) AS median_ratio,
  count(*) FILTER (WHERE verdict = 'MINORE') / count(*) AS minore_share,
  count(*) FILTER (WHERE verdict = 'MAJORE') / count(*) AS majore_share
FROM valuation WHERE ratio IS NOT NULL AND PAYS IS NOT NULL GROUP BY PAYS"""

UNIT_VALUE_OUTLIERS = _with(SILVER_DECLARATIONS_CTE) + """,
uv AS (
  SELECT d.id, d.CODE_NGP_INITIAL, d.VALEUR_INITIALE::DOUBLE * fx.rate / d.POIDS_INITIAL::DOUBLE AS unit_value
  FROM sd d JOIN fx_rates fx ON fx.DEVISE = d.DEVISE
  WHERE d.VALEUR_INITIALE > 0 AND d.POIDS_INITIAL > 0 AND d.CODE_NGP_INITIAL IS NOT NULL
),
m AS (SELECT CODE_NGP_INITIAL, median(unit_value) AS med FROM uv GROUP BY 1 HAVING count(*) >= 20),
dev AS (SELECT uv.*, m.med, abs(uv.unit_value - m.med) AS ad FROM uv JOIN m USING (CODE_NGP_INITIAL)),
mad AS (SELECT CODE_NGP_INITIAL, median(ad) AS mad FROM dev GROUP BY 1),
z AS (
  SELECT dev.id, dev.CODE_NGP_INITIAL, dev.unit_value, dev.med AS median_unit_value,
    CASE WHEN mad.mad <> 0 THEN (dev.unit_value - dev.med) / (1.4826 * mad.mad) END AS robust_z
  FROM dev JOIN mad USING (CODE_NGP_INITIAL)
)
SELECT * FROM z WHERE abs(robust_z) > 3.5"""

_FAMILY_RATE = _with(SILVER_DECLARATIONS_CTE) + """,
fr AS (
  SELECT d.*, h.family, fx.rate FROM sd d
  LEFT JOIN hs_codes h ON h.code = d.CODE_NGP_INITIAL LEFT JOIN fx_rates fx ON fx.DEVISE = d.DEVISE
)"""

DECLARATIONS_CUBE = _FAMILY_RATE + """
SELECT family, PAYS, strftime(DATE_DEPOT, '%Y-%m') AS month,
  CAST(grouping_id(family, PAYS, strftime(DATE_DEPOT, '%Y-%m')) AS INTEGER) AS grouping_id,
  count(*) AS declarations, sum(VALEUR_INITIALE::DOUBLE * rate) AS declared_mad
FROM fr GROUP BY CUBE (family, PAYS, strftime(DATE_DEPOT, '%Y-%m'))"""

MONTHLY_FAMILY_TREND = _FAMILY_RATE + """,
m AS (
  SELECT family, strftime(DATE_DEPOT, '%Y-%m') AS month,
    year(DATE_DEPOT) * 12 + month(DATE_DEPOT) AS mi, count(*) AS declarations,
    sum(VALEUR_INITIALE::DOUBLE * rate) AS declared_mad,
    count(*) FILTER (WHERE VALEUR > VALEUR_INITIALE) / nullif(count(*) FILTER (WHERE VALEUR IS NOT NULL AND VALEUR_INITIALE IS NOT NULL), 0) AS up_share
  FROM fr WHERE family IS NOT NULL AND DATE_DEPOT IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.family, a.month, a.declarations, a.declared_mad, a.up_share,
  (SELECT sum(b.declarations) FROM m b WHERE b.family = a.family AND b.mi BETWEEN a.mi - 2 AND a.mi) / 3.0 AS moving_avg_3m
FROM m a"""

TOP_CODES_BY_MONTH = _with(SILVER_DECLARATIONS_CTE) + """
SELECT month, CAST(rank AS INTEGER) AS rank, CODE_NGP_INITIAL, declarations FROM (
  SELECT month, CODE_NGP_INITIAL, declarations,
    row_number() OVER (PARTITION BY month ORDER BY declarations DESC, CODE_NGP_INITIAL) AS rank
  FROM (SELECT strftime(DATE_DEPOT, '%Y-%m') AS month, CODE_NGP_INITIAL, count(*) AS declarations
        FROM sd WHERE CODE_NGP_INITIAL IS NOT NULL AND DATE_DEPOT IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5"""

PARTNER_CONCENTRATION = _with(SILVER_DECLARATIONS_CTE) + """,
p AS (SELECT CODE_NGP_INITIAL, PAYS, count(*) AS n FROM sd
      WHERE CODE_NGP_INITIAL IS NOT NULL AND PAYS IS NOT NULL GROUP BY 1, 2),
t AS (SELECT CODE_NGP_INITIAL, sum(n) AS total, count(*) AS partners, sum(n * n) AS sq FROM p GROUP BY 1),
top AS (SELECT CODE_NGP_INITIAL, PAYS, n FROM (
  SELECT *, row_number() OVER (PARTITION BY CODE_NGP_INITIAL ORDER BY n DESC, PAYS) AS rn FROM p) WHERE rn = 1)
SELECT t.CODE_NGP_INITIAL, t.partners, t.sq::DOUBLE / (t.total::DOUBLE * t.total) AS hhi,
  top.PAYS AS top_partner, top.n / t.total AS top_share
FROM t JOIN top USING (CODE_NGP_INITIAL)"""

LATE_FILINGS = _with(SILVER_DECLARATIONS_CTE) + """,
w AS (
  SELECT id, DATE_DEPOT,
    max(DATE_DEPOT) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM sd WHERE DATE_DEPOT IS NOT NULL
)
SELECT id, DATE_DEPOT, watermark, CAST(watermark - DATE_DEPOT AS INTEGER) AS lag_days
FROM w WHERE DATE_DEPOT < watermark - INTERVAL 7 DAY"""

DAILY_FILING_SPIKES = _with(SILVER_DECLARATIONS_CTE) + """,
d AS (SELECT DATE_DEPOT, count(*) AS declarations FROM sd WHERE DATE_DEPOT IS NOT NULL GROUP BY 1)
SELECT a.DATE_DEPOT, a.declarations,
  coalesce((SELECT sum(b.declarations) FROM d b
            WHERE b.DATE_DEPOT BETWEEN a.DATE_DEPOT - INTERVAL 28 DAY AND a.DATE_DEPOT - INTERVAL 1 DAY), 0) / 28.0 AS trailing_avg,
  a.declarations > 2 * (coalesce((SELECT sum(b.declarations) FROM d b
            WHERE b.DATE_DEPOT BETWEEN a.DATE_DEPOT - INTERVAL 28 DAY AND a.DATE_DEPOT - INTERVAL 1 DAY), 0) / 28.0)
    AND coalesce((SELECT sum(b.declarations) FROM d b
            WHERE b.DATE_DEPOT BETWEEN a.DATE_DEPOT - INTERVAL 28 DAY AND a.DATE_DEPOT - INTERVAL 1 DAY), 0) > 0 AS spike
FROM d a"""

_PRICED_DAYS = _with(SILVER_PRICES_CTE) + """,
dp AS (SELECT url, date_scraping, min(prix) AS prix FROM sp
       WHERE url IS NOT NULL AND date_scraping IS NOT NULL AND prix > 0 GROUP BY 1, 2)"""

PRICE_CHANGES = _PRICED_DAYS + """
SELECT url, date_scraping, old_prix, prix AS new_prix, (prix - old_prix)::DOUBLE / old_prix::DOUBLE AS pct_change
FROM (SELECT *, lag(prix) OVER (PARTITION BY url ORDER BY date_scraping) AS old_prix FROM dp)
WHERE old_prix IS NOT NULL AND old_prix <> prix"""

PRICE_HISTORY_INTERVALS = _PRICED_DAYS + """,
s AS (SELECT *, CASE WHEN lag(prix) OVER (PARTITION BY url ORDER BY date_scraping) = prix THEN 0 ELSE 1 END AS nr FROM dp),
r AS (SELECT *, sum(nr) OVER (PARTITION BY url ORDER BY date_scraping ROWS UNBOUNDED PRECEDING) AS run FROM s),
g AS (SELECT url, run, min(date_scraping) AS valid_from, any_value(prix) AS prix, count(*) AS days FROM r GROUP BY 1, 2)
SELECT url, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY valid_from) AS valid_to, prix, days FROM g"""

LISTING_CHURN = _with(SILVER_PRICES_CTE) + """,
u AS (SELECT DISTINCT url, date_scraping FROM sp WHERE url IS NOT NULL AND date_scraping IS NOT NULL),
s AS (SELECT url, min(date_scraping) AS f, max(date_scraping) AS l FROM u GROUP BY url)
SELECT u.date_scraping, count(*) AS active,
  count(*) FILTER (WHERE u.date_scraping = s.f) AS first_seen,
  count(*) FILTER (WHERE u.date_scraping = s.l) AS last_seen
FROM u JOIN s USING (url) GROUP BY u.date_scraping"""

CURRENT_PRICES = _with(SILVER_PRICES_CTE) + """,
r AS (SELECT * FROM sp WHERE url IS NOT NULL AND date_scraping IS NOT NULL),
agg AS (SELECT url, min(date_scraping) AS first_seen, max(date_scraping) AS last_seen, count(*) AS sightings FROM r GROUP BY url),
pick AS (SELECT * FROM (
  SELECT r.*, row_number() OVER (PARTITION BY url ORDER BY date_scraping DESC, prix IS NULL, prix,
    marque NULLS FIRST, modele NULLS FIRST, categorie NULLS FIRST) AS rn FROM r) WHERE rn = 1)
SELECT agg.url, agg.first_seen, agg.last_seen, pick.prix, agg.sightings, pick.marque, pick.modele, pick.categorie
FROM agg JOIN pick USING (url)"""

CROSS_URL_DUPLICATES = _with(SILVER_PRICES_CTE) + """,
mk AS (
  SELECT url, concat_ws('|',
    trim(regexp_replace(lower(coalesce(categorie, '')), '[^\\p{L}\\p{N}]+', ' ', 'g')),
    trim(regexp_replace(lower(coalesce(marque, '')), '[^\\p{L}\\p{N}]+', ' ', 'g')),
    trim(regexp_replace(lower(coalesce(modele, '')), '[^\\p{L}\\p{N}]+', ' ', 'g'))) AS match_key
  FROM sp WHERE url IS NOT NULL
)
SELECT match_key, list_sort(list(DISTINCT url)) AS urls, count(DISTINCT url) AS url_count, count(*) AS sightings
FROM mk GROUP BY match_key HAVING count(DISTINCT url) >= 2"""

BRAND_SHARE = _with(SILVER_PRICES_CTE) + """,
c AS (SELECT categorie, marque, count(*) AS listings FROM sp WHERE categorie IS NOT NULL AND prix > 0 GROUP BY 1, 2)
SELECT categorie, marque, listings, listings / sum(listings) OVER (PARTITION BY categorie) AS share,
  CAST(row_number() OVER (PARTITION BY categorie ORDER BY listings DESC, marque ASC NULLS LAST) AS INTEGER) AS rank
FROM c"""

_MONTHLY_PRICES = _with(SILVER_PRICES_CTE) + """,
mp AS (SELECT categorie, strftime(date_scraping, '%Y-%m') AS month, prix::DOUBLE AS p FROM sp
       WHERE categorie IS NOT NULL AND date_scraping IS NOT NULL AND prix > 0)"""

PRICE_DISPERSION = _MONTHLY_PRICES + """
SELECT categorie, month, count(*) AS listings, quantile_cont(p, 0.1) AS p10, quantile_cont(p, 0.5) AS p50,
  quantile_cont(p, 0.9) AS p90, stddev_samp(p) / avg(p) AS cv
FROM mp GROUP BY 1, 2"""

CATEGORY_PRICE_INDEX = _MONTHLY_PRICES + """,
m AS (SELECT categorie, month, count(*) AS listings, median(p) AS median_price FROM mp GROUP BY 1, 2)
SELECT *, 100.0 * median_price / first_value(median_price) OVER (PARTITION BY categorie ORDER BY month) AS price_index FROM m"""

ROLLING_REFERENCE_PRICES = _with(SILVER_PRICES_CTE) + """,
cp AS (SELECT categorie, date_scraping AS d, prix::DOUBLE AS p FROM sp
       WHERE categorie IS NOT NULL AND date_scraping IS NOT NULL AND prix > 0),
days AS (SELECT DISTINCT categorie, d FROM cp)
SELECT days.categorie, days.d AS date, count(*) AS listings, median(cp.p) AS prix_reference
FROM days JOIN cp ON cp.categorie = days.categorie AND cp.d BETWEEN days.d - INTERVAL 29 DAY AND days.d
GROUP BY 1, 2"""

ASOF_VALUATION = _with(SILVER_DECLARATIONS_CTE, SILVER_PRICES_CTE, MATCHES_CTE) + """,
cp AS (SELECT categorie, date_scraping AS d, prix::DOUBLE AS p FROM sp
       WHERE categorie IS NOT NULL AND date_scraping IS NOT NULL AND prix > 0),
t AS (SELECT DISTINCT m.categorie, d.DATE_DEPOT FROM sd d JOIN matches m USING (id)
      WHERE m.categorie IS NOT NULL AND d.DATE_DEPOT IS NOT NULL),
w AS (SELECT t.categorie, t.DATE_DEPOT, count(*) AS listings, median(cp.p) AS med
      FROM t JOIN cp ON cp.categorie = t.categorie AND cp.d BETWEEN t.DATE_DEPOT - INTERVAL 89 DAY AND t.DATE_DEPOT
      GROUP BY 1, 2),
v AS (
  SELECT d.id, d.DATE_DEPOT, m.categorie,
    CASE WHEN m.categorie IS NOT NULL AND d.DATE_DEPOT IS NOT NULL THEN coalesce(w.listings, 0) END AS listings,
    CASE WHEN coalesce(w.listings, 0) >= 5 THEN w.med END AS prix_reference,
    d.VALEUR_INITIALE, d.POIDS_INITIAL, m.unit_grams, fx.rate
  FROM sd d JOIN matches m USING (id)
  LEFT JOIN w ON w.categorie = m.categorie AND w.DATE_DEPOT = d.DATE_DEPOT
  LEFT JOIN fx_rates fx ON fx.DEVISE = d.DEVISE
),
r AS (
  SELECT id, DATE_DEPOT, categorie, listings, prix_reference,
    CASE WHEN POIDS_INITIAL > 0 THEN VALEUR_INITIALE::DOUBLE * rate * unit_grams::DOUBLE
      / (POIDS_INITIAL::DOUBLE * 1000.0 * prix_reference) END AS ratio
  FROM v
)
SELECT *, CASE WHEN ratio IS NULL THEN NULL WHEN ratio < 0.8 THEN 'MINORE' WHEN ratio > 1.2 THEN 'MAJORE'
               ELSE 'NORMAL' END AS verdict FROM r"""

_REVISION_WINNERS = """
rv AS (
  SELECT DISTINCT id,
    CASE WHEN regexp_full_match(trim(DATE_DEPOT, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(trim(DATE_DEPOT, ' ') AS DATE) END AS DATE_DEPOT,
    try_cast(try_cast(VALEUR_INITIALE AS VARCHAR) AS DECIMAL(12,2)) AS VALEUR_INITIALE,
    try_cast(try_cast(VALEUR AS VARCHAR) AS DECIMAL(12,2)) AS VALEUR,
    try_cast(try_cast(POIDS AS VARCHAR) AS DECIMAL(12,3)) AS POIDS,
    try_cast(try_cast(POIDS_INITIAL AS VARCHAR) AS DECIMAL(12,3)) AS POIDS_INITIAL,
    trim(CODE_NGP, ' ') AS CODE_NGP, trim(CODE_NGP_INITIAL, ' ') AS CODE_NGP_INITIAL,
    trim(PAYS, ' ') AS PAYS, trim(DEVISE, ' ') AS DEVISE, op, extracted_at
  FROM declaration_revisions {cutoff}
),
win AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, (op = 'D') DESC,
    DATE_DEPOT DESC NULLS LAST, VALEUR_INITIALE DESC NULLS LAST, VALEUR DESC NULLS LAST, POIDS DESC NULLS LAST,
    POIDS_INITIAL DESC NULLS LAST, CODE_NGP DESC NULLS LAST, CODE_NGP_INITIAL DESC NULLS LAST,
    PAYS DESC NULLS LAST, DEVISE DESC NULLS LAST, op DESC) AS rn
  FROM rv) WHERE rn = 1)"""

_MERGED = """
SELECT {cols} FROM sd WHERE id NOT IN (SELECT id FROM win)
UNION ALL
SELECT {cols} FROM win WHERE op <> 'D'"""

DECLARATION_REVISIONS_MERGE = (
    _with(SILVER_DECLARATIONS_CTE, _REVISION_WINNERS.replace("{cutoff}", "")) + _MERGED.replace("{cols}", SILVER_COLUMNS)
)

DECLARATIONS_ASOF_SNAPSHOT = _with(
    SILVER_DECLARATIONS_CTE, _REVISION_WINNERS.replace("{cutoff}", "WHERE extracted_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'")
) + _MERGED.replace("{cols}", SILVER_COLUMNS)

REVISION_LAG_PROFILE = _with(SILVER_DECLARATIONS_CTE) + """,
r AS (SELECT DISTINCT * FROM declaration_revisions),
k AS (SELECT DISTINCT id, DATE_DEPOT FROM sd),
j AS (
  SELECT strftime(timezone('UTC', r.extracted_at), '%Y-%m') AS month, r.op, k.id AS kid,
    CASE WHEN k.DATE_DEPOT IS NOT NULL THEN CAST(timezone('UTC', r.extracted_at) AS DATE) - k.DATE_DEPOT END AS lag
  FROM r LEFT JOIN k ON k.id = r.id
)
SELECT month, op, count(*) AS revisions, count(kid) AS known_ids, median(lag)::DOUBLE AS median_lag_days
FROM j GROUP BY 1, 2"""

STREAM_DAILY_KPIS = _with(SILVER_DECLARATIONS_CTE) + """
SELECT d.DATE_DEPOT, count(*) AS declarations, sum(d.VALEUR_INITIALE::DOUBLE * fx.rate) AS declared_mad,
  count(*) FILTER (WHERE d.VALEUR > d.VALEUR_INITIALE) AS revalued_up
FROM sd d LEFT JOIN fx_rates fx ON fx.DEVISE = d.DEVISE GROUP BY d.DATE_DEPOT"""

STREAM_VALUATION_ALERTS = _VALUATION + """
SELECT id, CODE_NGP_INITIAL, categorie, ratio FROM valuation WHERE verdict = 'MINORE'"""

STREAM_DUPLICATE_DECLARATIONS = _with(SILVER_DECLARATIONS_CTE) + """
SELECT id, first_id FROM (
  SELECT id, min(id) OVER (PARTITION BY DATE_DEPOT, VALEUR_INITIALE, VALEUR, POIDS, POIDS_INITIAL, CODE_NGP,
    CODE_NGP_INITIAL, PAYS, DEVISE) AS first_id FROM sd
) WHERE id <> first_id"""

SILVER_DECLARATIONS_BY_MONTH = _with(SILVER_DECLARATIONS_CTE) + """
SELECT strftime(DATE_DEPOT, '%Y-%m') AS month, count(*) AS rows FROM sd GROUP BY 1"""

def _quality_rows(dataset: str, cte: str, columns: list[str], dup_keys: list[str], extra: dict[str, str]) -> str:
    n = f"(SELECT count(*) FROM {cte})"
    checks = {f"null_{c}": f"{c} IS NULL" for c in columns}
    checks.update(extra)
    parts = [
        f"SELECT '{dataset}' AS dataset, 'silver_rows' AS \"check\", {n} AS value, NULL::DOUBLE AS pct",
    ]
    for name, cond in checks.items():
        parts.append(
            f"SELECT '{dataset}', '{name}', count(*) FILTER (WHERE {cond}), "
            f"CASE WHEN {n} > 0 THEN count(*) FILTER (WHERE {cond}) * 100.0 / {n} ELSE 0.0 END FROM {cte}"
        )
    dup = f"(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {cte} GROUP BY {', '.join(dup_keys)} HAVING count(*) > 1))"
    parts.append(f"SELECT '{dataset}', 'duplicate_rows', {dup}, CASE WHEN {n} > 0 THEN {dup} * 100.0 / {n} ELSE 0.0 END")
    return "\nUNION ALL ".join(parts)


_DECL_COLS = SILVER_COLUMNS.split(", ")
_PRICE_COLS = ["marque", "modele", "prix", "devise", "type_prix", "site_source", "url", "date_scraping", "categorie"]

BRONZE_TO_SILVER = (
    _with(SILVER_DECLARATIONS_CTE, SILVER_PRICES_CTE)
    + " SELECT dataset, \"check\", CAST(value AS BIGINT) AS value, pct FROM (\n"
    + "SELECT 'declarations' AS dataset, 'bronze_rows' AS \"check\", (SELECT count(*) FROM declarations) AS value, NULL::DOUBLE AS pct\n"
    + "UNION ALL SELECT 'prices', 'bronze_rows', (SELECT count(*) FROM price_listings), NULL::DOUBLE\nUNION ALL "
    + _quality_rows("declarations", "sd", _DECL_COLS, _DECL_COLS[1:], {})
    + "\nUNION ALL "
    + _quality_rows(
        "prices",
        "sp",
        _PRICE_COLS,
        ["url"],
        {
            "invalid_urls": "url IS NULL OR NOT starts_with(url, 'https://shop.example')",
            "invalid_prices": "prix IS NULL OR prix <= 0",
        },
    )
    + ")"
)

SILVER_TO_GOLD = """
SELECT 'product_matches' AS dataset, count(*) AS rows FROM declarations
UNION ALL SELECT 'fct_declarations_valuation', count(*) FROM declarations"""

DECLARATIONS_SQL_REFRESH = "SELECT 'declarations' AS table_name, count(*) AS rows_written FROM declarations"

GOLD_MARTS = _VALUATION + """
SELECT 'stg_declarations' AS name, 'view' AS kind, (SELECT count(*) FROM sd) AS rows
UNION ALL SELECT 'stg_market_prices', 'view', (SELECT count(*) FROM sp)
UNION ALL SELECT 'stg_product_matches', 'view', (SELECT count(*) FROM matches)
UNION ALL SELECT 'fct_declarations_valuation', 'table', (SELECT count(*) FROM valuation)
UNION ALL SELECT 'mart_risk_by_hs_code', 'table', (SELECT count(DISTINCT CODE_NGP_INITIAL) + count(DISTINCT CASE WHEN CODE_NGP_INITIAL IS NULL THEN 1 END) FROM valuation)
UNION ALL SELECT 'mart_daily_kpis', 'table', (SELECT count(DISTINCT DATE_DEPOT) + count(DISTINCT CASE WHEN DATE_DEPOT IS NULL THEN 1 END) FROM valuation)
UNION ALL SELECT 'assert_positive_declared_value', 'test', (SELECT count(*) FROM sd WHERE VALEUR_INITIALE IS NULL OR VALEUR_INITIALE <= 0)"""

LAKE_REFRESH = _VALUATION + """
SELECT 'bronze' AS layer, 'declarations' AS dataset, (SELECT count(*) FROM declarations) AS rows
UNION ALL SELECT 'bronze', 'prices', (SELECT count(*) FROM price_listings)
UNION ALL SELECT 'silver', 'declarations', (SELECT count(*) FROM sd)
UNION ALL SELECT 'silver', 'prices', (SELECT count(*) FROM sp)
UNION ALL SELECT 'gold', 'product_matches', (SELECT count(*) FROM matches)
UNION ALL SELECT 'gold', 'fct_declarations_valuation', (SELECT count(*) FROM valuation)
UNION ALL SELECT 'gold', 'mart_risk_by_hs_code', (SELECT count(DISTINCT CODE_NGP_INITIAL) + count(DISTINCT CASE WHEN CODE_NGP_INITIAL IS NULL THEN 1 END) FROM valuation)
UNION ALL SELECT 'gold', 'mart_daily_kpis', (SELECT count(DISTINCT DATE_DEPOT) + count(DISTINCT CASE WHEN DATE_DEPOT IS NULL THEN 1 END) FROM valuation)"""


REFERENCE_PRICE_DRIFT = _with(SILVER_PRICES_CTE, REFERENCES_CTE) + """,
cp AS (SELECT categorie, date_scraping AS d, prix::DOUBLE AS p FROM sp
       WHERE categorie IS NOT NULL AND date_scraping IS NOT NULL AND prix > 0),
days AS (SELECT DISTINCT categorie, d FROM cp),
w AS (SELECT days.categorie, days.d, count(*) AS listings, median(cp.p) AS med
      FROM days JOIN cp ON cp.categorie = days.categorie AND cp.d BETWEEN days.d - INTERVAL 89 DAY AND days.d
      GROUP BY 1, 2)
SELECT w.categorie, w.d AS date, w.listings, CASE WHEN w.listings >= 5 THEN w.med END AS prix_reference_window,
  refs.prix_reference AS prix_reference_all,
  CASE WHEN w.listings >= 5 THEN w.med END / refs.prix_reference - 1.0 AS drift
FROM w JOIN refs USING (categorie)"""


PARTNER_FAMILY_VALUATION = _VALUATION + """,
g AS (
  SELECT v.PAYS, h.family, count(*) AS declarations, count(v.verdict) AS valued,
    count(*) FILTER (WHERE v.verdict = 'MINORE') AS minore, count(*) FILTER (WHERE v.verdict = 'MAJORE') AS majore
  FROM valuation v LEFT JOIN hs_codes h ON h.code = v.CODE_NGP_INITIAL GROUP BY 1, 2
)
SELECT PAYS, family, declarations, valued,
  CASE WHEN valued > 0 THEN minore / valued END AS minore_share,
  CASE WHEN valued > 0 THEN majore / valued END AS majore_share
FROM g"""

INVOICE_RECONCILIATION = _with(SILVER_DECLARATIONS_CTE) + """,
lines AS (
  SELECT declaration_id, try_cast(try_cast(montant AS VARCHAR) AS DECIMAL(12,2)) AS amount
  FROM declaration_items WHERE declaration_id IS NOT NULL
),
invoices AS (
  SELECT declaration_id, count(*) AS items, sum(amount) AS invoice_total, bool_or(amount IS NULL) AS untyped
  FROM lines GROUP BY 1
)
SELECT i.declaration_id, i.items, i.invoice_total, d.VALEUR_INITIALE AS declared, i.invoice_total - d.VALEUR_INITIALE AS gap,
  CASE WHEN d.id IS NULL THEN 'unknown_declaration' WHEN untyped OR d.VALEUR_INITIALE IS NULL THEN 'incomplete'
    WHEN i.invoice_total = d.VALEUR_INITIALE THEN 'equal' WHEN i.invoice_total > d.VALEUR_INITIALE THEN 'above'
    ELSE 'below' END AS status
FROM invoices i LEFT JOIN sd d ON d.id = i.declaration_id"""

# Every article is compared with every product.
_WORDS = r"list_sort(list_distinct(regexp_extract_all(strip_accents(lower({text})), '[\p{L}\p{Nd}]+')))"
ITEM_MATCHES_CTE = f"""
products AS (
  SELECT {_WORDS.replace('{text}', 'modele')} AS words, median(prix::DOUBLE) AS prix_reference, count(*) AS listings
  FROM sp WHERE prix > 0 AND modele IS NOT NULL GROUP BY 1 HAVING len(words) > 0
),
texts AS (SELECT DISTINCT {_WORDS.replace('{text}', 'designation')} AS words FROM declaration_items),
compared AS (
  SELECT t.words, array_to_string(p.words, ' ') AS product, prix_reference, listings,
    len(list_intersect(t.words, p.words)) AS common, common / (len(t.words) + len(p.words) - common) AS match_score
  FROM texts t, products p
),
nearest AS (
  SELECT * FROM compared WHERE match_score >= 0.6
  QUALIFY row_number() OVER (PARTITION BY words ORDER BY match_score DESC, product) = 1
),
item_matches AS (
  SELECT i.*, n.product, n.match_score, n.prix_reference, n.listings
  FROM declaration_items i LEFT JOIN nearest n ON n.words = {_WORDS.replace('{text}', 'i.designation')}
)"""

ITEM_MATCHES = _with(SILVER_PRICES_CTE, ITEM_MATCHES_CTE) + """
SELECT item_id, product, match_score, prix_reference, listings FROM item_matches"""

INVOICE_VALUATION = _with(SILVER_DECLARATIONS_CTE, SILVER_PRICES_CTE, ITEM_MATCHES_CTE) + """,
lines AS (
  SELECT m.declaration_id, m.montant * fx.rate AS declared, m.quantite * m.prix_reference AS market,
    m.product IS NOT NULL AND fx.rate IS NOT NULL AND isfinite(m.quantite) AND m.quantite > 0
      AND isfinite(m.montant) AND m.montant > 0 AS valued
  FROM item_matches m JOIN sd ON sd.id = m.declaration_id LEFT JOIN fx_rates fx ON fx.DEVISE = sd.DEVISE
),
sums AS (
  SELECT declaration_id, count(*) AS items, count(*) FILTER (WHERE valued) AS valued,
    sum(declared) FILTER (WHERE valued) AS declared_mad, sum(market) FILTER (WHERE valued) AS market_mad
  FROM lines GROUP BY 1
)
SELECT *, declared_mad / market_mad AS ratio,
  CASE WHEN ratio < 0.8 THEN 'MINORE' WHEN ratio > 1.2 THEN 'MAJORE' WHEN ratio IS NOT NULL THEN 'NORMAL' END AS verdict
FROM sums"""

_UNIT_VALUES = """
uv AS (
  SELECT sd.*, VALEUR > VALEUR_INITIALE AS up,
    CASE WHEN VALEUR_INITIALE > 0 AND POIDS_INITIAL > 0
         THEN VALEUR_INITIALE::DOUBLE * fx.rate / POIDS_INITIAL::DOUBLE END AS unit_value,
    CASE WHEN VALEUR > 0 AND POIDS > 0 THEN VALEUR::DOUBLE * fx.rate / POIDS::DOUBLE END AS assessed
  FROM sd LEFT JOIN fx_rates fx ON fx.DEVISE = sd.DEVISE
)"""

DECLARATION_FEATURES = _with(SILVER_DECLARATIONS_CTE, _UNIT_VALUES) + """,
found AS (
  SELECT id, unit_value, up, DATE_DEPOT, DATE_DEPOT IS NOT NULL AND CODE_NGP_INITIAL IS NOT NULL AS coded, PAYS IS NOT NULL AS routed,
    count(*) OVER code AS cn, avg(up::INTEGER) OVER code AS cs, avg(unit_value) OVER code AS cu,
    count(*) OVER route AS rn, avg(up::INTEGER) OVER route AS rs, max(DATE_DEPOT) OVER route AS latest
  FROM uv WINDOW
    code AS (PARTITION BY CODE_NGP_INITIAL ORDER BY DATE_DEPOT RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    route AS (PARTITION BY CODE_NGP_INITIAL, PAYS ORDER BY DATE_DEPOT RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT id, unit_value, CASE WHEN coded THEN cn ELSE 0 END AS code_count, CASE WHEN coded THEN cs END AS code_up_share,
  CASE WHEN coded THEN cu END AS code_unit_value, CASE WHEN coded AND routed THEN rn ELSE 0 END AS route_count,
  CASE WHEN coded AND routed THEN rs END AS route_up_share, CASE WHEN coded AND routed THEN DATE_DEPOT - latest END AS route_days,
  up AS revalued_up
FROM found"""

COMPARABLE_VALUATION = _with(SILVER_DECLARATIONS_CTE, _UNIT_VALUES) + """,
found AS (
  SELECT a.id, count(*) AS n, median(b.assessed) AS median
  FROM uv a JOIN uv b ON b.CODE_NGP = a.CODE_NGP_INITIAL AND b.PAYS = a.PAYS AND b.assessed IS NOT NULL
    AND b.DATE_DEPOT BETWEEN a.DATE_DEPOT - INTERVAL 90 DAY AND a.DATE_DEPOT - INTERVAL 1 DAY
  GROUP BY 1
)
SELECT uv.id, unit_value, coalesce(n, 0) AS comparables, CASE WHEN n >= 5 THEN median END AS reference_value,
  unit_value / CASE WHEN n >= 5 THEN median END AS ratio,
  CASE WHEN ratio < 0.8 THEN 'MINORE' WHEN ratio > 1.2 THEN 'MAJORE' WHEN ratio IS NOT NULL THEN 'NORMAL' END AS verdict
FROM uv LEFT JOIN found USING (id)"""


STATEMENTS = {
    "silver_declarations": SILVER_DECLARATIONS,
    "silver_prices": SILVER_PRICES,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "declaration_quarantine": DECLARATION_QUARANTINE,
    "currency_coherence": CURRENCY_COHERENCE,
    "reclassification_audit": RECLASSIFICATION_AUDIT,
    "reclassification_flows": RECLASSIFICATION_FLOWS,
    "revaluation_profile": REVALUATION_PROFILE,
    "weight_discrepancy": WEIGHT_DISCREPANCY,
    "revaluation_by_code": REVALUATION_BY_CODE,
    "country_currency_matrix": COUNTRY_CURRENCY_MATRIX,
    "duplicate_declaration_groups": DUPLICATE_DECLARATION_GROUPS,
    "assert_positive_declared_value": ASSERT_POSITIVE_DECLARED_VALUE,
    "revaluation_histogram": REVALUATION_HISTOGRAM,
    "declaration_quality_by_month": DECLARATION_QUALITY_BY_MONTH,
    "price_quality_by_day": PRICE_QUALITY_BY_DAY,
    "match_keys": MATCH_KEYS,
    "product_matches": PRODUCT_MATCHES,
    "reference_prices": REFERENCE_PRICES,
    "declaration_valuation": DECLARATION_VALUATION,
    "risk_by_hs_code": RISK_BY_HS_CODE,
    "daily_kpis": DAILY_KPIS,
    "verdict_vs_revaluation": VERDICT_VS_REVALUATION,
    "inspection_shortlist": INSPECTION_SHORTLIST,
    "valuation_coverage": VALUATION_COVERAGE,
    "ratio_by_partner": RATIO_BY_PARTNER,
    "unit_value_outliers": UNIT_VALUE_OUTLIERS,
    "declarations_cube": DECLARATIONS_CUBE,
    "monthly_family_trend": MONTHLY_FAMILY_TREND,
    "top_codes_by_month": TOP_CODES_BY_MONTH,
    "partner_concentration": PARTNER_CONCENTRATION,
    "late_filings": LATE_FILINGS,
    "daily_filing_spikes": DAILY_FILING_SPIKES,
    "price_changes": PRICE_CHANGES,
    "price_history_intervals": PRICE_HISTORY_INTERVALS,
    "listing_churn": LISTING_CHURN,
    "current_prices": CURRENT_PRICES,
    "cross_url_duplicates": CROSS_URL_DUPLICATES,
    "brand_share": BRAND_SHARE,
    "price_dispersion": PRICE_DISPERSION,
    "category_price_index": CATEGORY_PRICE_INDEX,
    "rolling_reference_prices": ROLLING_REFERENCE_PRICES,
    "asof_valuation": ASOF_VALUATION,
    "declaration_revisions_merge": DECLARATION_REVISIONS_MERGE,
    "declarations_asof_snapshot": DECLARATIONS_ASOF_SNAPSHOT,
    "revision_lag_profile": REVISION_LAG_PROFILE,
    "stream_declarations_to_silver": SILVER_DECLARATIONS,
    "declarations_incremental_silver": SILVER_DECLARATIONS,
    "stream_daily_kpis": STREAM_DAILY_KPIS,
    "stream_current_prices": CURRENT_PRICES,
    "stream_declaration_revisions": DECLARATION_REVISIONS_MERGE,
    "stream_valuation_alerts": STREAM_VALUATION_ALERTS,
    "stream_duplicate_declarations": STREAM_DUPLICATE_DECLARATIONS,
    "silver_declarations_by_month": SILVER_DECLARATIONS_BY_MONTH,
    "bronze_to_silver": BRONZE_TO_SILVER,
    "silver_to_gold": SILVER_TO_GOLD,
    "declarations_sql_refresh": DECLARATIONS_SQL_REFRESH,
    "gold_marts": GOLD_MARTS,
    "lake_refresh": LAKE_REFRESH,
    "reference_price_drift": REFERENCE_PRICE_DRIFT,
    "partner_family_valuation": PARTNER_FAMILY_VALUATION,
    "invoice_reconciliation": INVOICE_RECONCILIATION,
    "item_matches": ITEM_MATCHES,
    "invoice_valuation": INVOICE_VALUATION,
    "declaration_features": DECLARATION_FEATURES,
    "comparable_valuation": COMPARABLE_VALUATION,
}
