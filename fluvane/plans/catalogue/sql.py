"""DuckDB reference SQL used to test the catalogue queries."""

from fluvane.sources.sql import (
    RESPONSE_CTES,
    parse_epoch_date,
    number,
    parse_source_date,
    parse_formatted_date,
)

CATALOGUE_LIST_RESOURCES = """
SELECT p.name, coalesce(title, '') AS title, position, file.id AS resource_id,
       coalesce(file.format, '') AS format, coalesce(file.name, '') AS resource_name
FROM catalogue_packages p
LEFT JOIN (
    SELECT name, unnest(resources) AS file, (generate_subscripts(resources, 1) - 1)::INT AS position
    FROM catalogue_packages
) USING (name)
"""

CATALOGUE_PICK_RESOURCE = f"""
SELECT name, resource_id, upper(format) AS format, position
FROM catalogue_packages
LEFT JOIN (
    FROM ({CATALOGUE_LIST_RESOURCES})
    WHERE upper(format) IN ('CSV', 'JSON')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY upper(format), position) = 1
) USING (name)
"""

CATALOGUE_SEARCH = """
SELECT search, name, coalesce(title, '') AS title,
       coalesce(len(resources), 0)::INT AS resource_count,
       coalesce([file.id FOR file IN resources[1:3]], []) AS first_resource_ids
FROM (
    SELECT *, unnest(['school cases', 'outbreak', 'respiratory', 'influenza children']) AS search
    FROM catalogue_packages
)
WHERE list_bool_and([
    (contains(lower(name), word) OR contains(lower(title), word) OR contains(lower(notes), word))
        IS TRUE
    FOR word IN string_split(search, ' ')
])
"""

CATALOGUE_RECONCILE_PAGES = f"""
WITH {RESPONSE_CTES}
SELECT c.dataset, c.resource_id, count(*) AS replies, count(*) FILTER (NOT c.usable) AS bad_replies,
       count(r.page_id) AS pages_used, coalesce(sum(len(r.items)), 0)::BIGINT AS records_fetched,
       max(coalesce((r.reply ->> '$.result.total')::BIGINT, 0)) FILTER (r.usable)
           AS records_expected,
       CASE WHEN pages_used = 0 THEN 'FAILED'
            WHEN records_fetched >= records_expected THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
FROM checked_replies c LEFT JOIN replies r ON r.page_id = c.page_id
GROUP BY c.dataset, c.resource_id
"""

CATALOGUE_PREVIEW_RECORDS = f"""
WITH {RESPONSE_CTES},
shown AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, resource_id ORDER BY page_offset, position)
              AS record_no
    FROM records
    QUALIFY record_no <= 5
)
SELECT dataset, resource_id, record_no::INT AS record_no, field, record ->> field AS value,
       [entry ->> 'type' FOR entry IN fields IF (entry ->> 'id') = field][1] AS declared_type
FROM (SELECT *, unnest(json_keys(record)) AS field FROM shown)
"""

CATALOGUE_FIELD_DRIFT = f"""
WITH {RESPONSE_CTES},
declared AS (
    SELECT DISTINCT dataset, entry ->> 'id' AS field, entry ->> 'type' AS type
    FROM (SELECT dataset, unnest(fields) AS entry FROM replies)
),
seen AS (
    SELECT dataset, field, count(*) AS records_present,
           count(*) FILTER (coalesce(record ->> field, '') = '') AS records_blank,
           count(*) FILTER (list_contains(declared_ids, field) IS NOT TRUE) AS records_undeclared
    FROM (
        SELECT *, unnest(json_keys(record)) AS field
        FROM (SELECT dataset, record, [f ->> 'id' FOR f IN fields] AS declared_ids FROM records)
    )
    GROUP BY ALL
)
SELECT dataset, field, records_present,
       (SELECT count(*) FROM records r WHERE r.dataset = s.dataset) - records_present
           AS records_absent,
       records_blank, records_undeclared,
       ARRAY(SELECT type FROM declared d
             WHERE d.dataset = s.dataset AND d.field = s.field AND type IS NOT NULL
             ORDER BY type) AS declared_types
FROM seen s
"""

AUDIT_SOURCE_DATES = f"""
WITH {RESPONSE_CTES},
date_fields AS (
    SELECT dataset, record,
           unnest(CASE dataset
               WHEN 'school_cases' THEN ['reported_date', 'collected_date']
               WHEN 'outbreaks' THEN ['date_outbreak_began', 'date_outbreak_declared_over']
           END) AS field
    FROM records
)
SELECT dataset, field,
       CASE WHEN coalesce(written, '') = '' THEN 'missing'
            WHEN {parse_epoch_date("written")} IS NOT NULL
                THEN CASE WHEN {number("written")} > 1e15 THEN 'epoch_ns'
                          WHEN {number("written")} > 1e12 THEN 'epoch_ms' ELSE 'epoch_s' END
            WHEN {parse_formatted_date("written", "%Y-%m-%d")} IS NOT NULL THEN 'iso'
            WHEN {parse_formatted_date("written", "%d/%m/%Y")} IS NOT NULL THEN 'day_first'
            WHEN {parse_formatted_date("written", "%m/%d/%Y")} IS NOT NULL THEN 'month_first'
            ELSE 'invalid' END AS form,
       count(*) AS records, min({parse_source_date("written")}) AS earliest,
       max({parse_source_date("written")}) AS latest
FROM (SELECT dataset, field, record ->> field AS written FROM date_fields)
GROUP BY ALL
"""
