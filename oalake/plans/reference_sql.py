"""Reference SQL (DuckDB dialect) stating what each job returns, over the same tables as views.

Each constant is one self-contained SELECT named for the job whose result it
states; the tests run it in DuckDB and compare with the Spark job.  ``WORKS``
restates the work-record typing rules of ``functions.records`` in SQL: a
payload is kept when it is one JSON object and every typed leaf (top level,
the best and first locations, and the first ten locations and authors) that
holds a value casts.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-01-31 00:00:00'"


def _bool_ok(expr: str) -> str:
    return f"({expr} is null or lower(trim({expr})) in ('true', 'false'))"


def _date_ok(expr: str) -> str:
    return (f"({expr} is null or (regexp_full_match({expr}, '\\s*[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}\\s*') "
            f"and try_cast(trim({expr}) as date) is not null))")


def _ts_ok(expr: str) -> str:
    return (f"({expr} is null or (regexp_full_match({expr}, '\\s*[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
            f"([T ][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?\\s*') "
            f"and try_cast(trim({expr}) as timestamp) is not null))")


def _loc_ok(path: str) -> str:
    def leaf(k: str) -> str:
        return f"json_extract_string(j, {path} || '.{k}')"
    return f"({_ts_ok(leaf('updated'))} and {_bool_ok(leaf('is_best'))} and {_date_ok(leaf('oa_date'))})"


def _s(key: str) -> str:
    return f"json_extract_string(j, '$.{key}')"


def _to_bool(expr: str) -> str:
    return f"(case lower(trim({expr})) when 'true' then true when 'false' then false end)"


_LOC_I = "'$.oa_locations[' || i || ']'"
_AUTH_I = "'$.z_authors[' || i || ']'"

WORKS = f"""
with payloads as (
  select id, response_jsonb as j from pub where response_jsonb is not null
), works as (
  select id, j,
    {_s('doi')} as doi, {_s('oa_status')} as oa_status, {_s('year')} as year,
    {_s('journal_issn_l')} as journal_issn_l, {_s('journal_issns')} as journal_issns,
    {_s('publisher')} as publisher, {_s('title')} as title, {_s('genre')} as genre,
    {_s('journal_name')} as journal_name,
    {_to_bool(_s('is_oa'))} as is_oa, {_to_bool(_s('journal_is_oa'))} as journal_is_oa,
    {_to_bool(_s('journal_is_in_doaj'))} as journal_is_in_doaj,
    try_cast(trim({_s('published_date')}) as date) as published_date,
    try_cast(trim({_s('updated')}) as timestamp) as updated,
    json_extract_string(j, '$.best_oa_location.license') as best_license,
    json_extract_string(j, '$.best_oa_location.version') as best_version,
    json_extract_string(j, '$.best_oa_location.endpoint_id') as best_endpoint_id,
    json_extract_string(j, '$.best_oa_location.url') as best_url,
    json_type(j, '$.best_oa_location') = 'OBJECT' as has_best,
    try_cast(trim(json_extract_string(j, '$.first_oa_location.oa_date')) as date) as first_oa_date
  from payloads
  where json_valid(j) and json_type(j) = 'OBJECT' and ltrim(j) like '{{%' and rtrim(j) like '%}}'
    and {_bool_ok(_s('is_oa'))} and {_bool_ok(_s('journal_is_oa'))} and {_bool_ok(_s('journal_is_in_doaj'))}
    and ({_s('data_standard')} is null or try_cast(trim({_s('data_standard')}) as bigint) is not null)
    and {_date_ok(_s('published_date'))} and {_ts_ok(_s('updated'))}
    and (coalesce(json_type(j, '$.best_oa_location'), 'NULL') <> 'OBJECT' or {_loc_ok("'$.best_oa_location'")})
    and (coalesce(json_type(j, '$.first_oa_location'), 'NULL') <> 'OBJECT' or {_loc_ok("'$.first_oa_location'")})
    and not exists (select 1 from range(10) r(i)
                    where json_type(j, {_LOC_I}) = 'OBJECT' and not {_loc_ok(_LOC_I)})
    and not exists (select 1 from range(10) r(i)
                    where json_type(j, {_AUTH_I}) = 'OBJECT'
                      and not {_bool_ok(f"json_extract_string(j, {_AUTH_I} || '.\"authenticated-orcid\"')")})
), locations as (
  select w.doi, w.journal_issn_l, json_extract_string(w.j, '$.oa_locations[' || i || '].endpoint_id') as endpoint_id
  from works w, range(10) r(i)
  where json_type(w.j, '$.oa_locations[' || i || ']') = 'OBJECT'
)
"""


def _word(phrase: str, case_sensitive: bool = False, end: bool = True, chars: str = "A-Za-z0-9_") -> str:
    flags = "" if case_sensitive else "(?i)"
    tail = f"($|[^{chars}])" if end else ""
    return f"regexp_matches(publisher, '{flags}(^|[^{chars}]){phrase}{tail}')"


CORPUS_CASE = f"""case
    when {_word('elsevier')} then 'Elsevier'
    when {_word('wiley')} then 'Wiley'
    when {_word('springer')} then 'Springer'
    when {_word('informa')} or ({_word('taylor')} and {_word('francis')}) then 'Taylor & Francis'
    when {_word('oxford university press')} then 'OUP'
    when {_word('sage publication', end=False)} then 'SAGE'
    when {_word('MDPI', case_sensitive=True)} then 'MDPI AG'
    when {_word('institute of electrical and electronics engineers')} or {_word('ieee')} then 'IEEE'
    when {_word('american chemical society')} then 'American Chemical Society'
    when {_word('IOP Publishing')} then 'IOP Publishing'
    when {_word('Wolters Kluwer Health')} then 'Wolters Kluwer Health'
    when {_word('Royal Society of Chemistry')} then 'Royal Society of Chemistry'
    when {_word('Cambridge University Press')} then 'Cambridge University Press'
    when {_word('Georg Thieme')} then 'Georg Thieme Verlag KG'
    when {_word('Public Library of Science')} then 'Public Library of Science'
    when {_word('BMJ Publishing')} then 'BMJ Publishing'
    when {_word('Walter de Gruyter')} then 'Walter de Gruyter'
    when {_word('SciELO')} then 'SciELO'
    when {_word('Hindawi Limited')} then 'Hindawi Limited'
    when {_word('EDP Sciences')} then 'EDP Sciences'
  end"""

_U = "\\p{L}\\p{N}_"
SCRAPE_CASE = f"""case
    when publisher is null then null
    when {_word('elsevier', chars=_U)} then 'Elsevier'
    when {_word('wiley', chars=_U)} then 'Wiley'
    when {_word('springer', chars=_U)} then 'Springer'
    when {_word('informa', chars=_U)} or ({_word('taylor', chars=_U)} and {_word('francis', True, chars=_U)})
      then 'Taylor & Francis'
    when {_word('oxford university press', chars=_U)} then 'OUP'
    when {_word('sage publication', end=False, chars=_U)} then 'SAGE'
    else 'other'
  end"""

LOG_OA_RATES = WORKS + f"""
select {AS_OF} as time, coalesce(oa_status, 'null') as status, count(*) as num_articles
from works group by 2
"""

CLASSIFY_PUBLISHERS = WORKS + f"""
select publisher, {CORPUS_CASE} as corpus, {SCRAPE_CASE} as scrape
from (select distinct publisher from works where publisher is not null)
"""

LOG_OA_RATES_BY_PUBLISHER = WORKS + f"""
select {AS_OF} as time, p as publisher, oa_status, count(*) as num_articles
from (select {CORPUS_CASE} as p, oa_status from works where oa_status is not null)
where p is not null group by p, oa_status
"""

LOG_VERSION_RATES = WORKS + f"""
select {AS_OF} as time, coalesce(oa_status, 'null') as oa_status, coalesce(best_version, 'null') as version,
       count(*) as num_articles
from works group by 2, 3
"""

LOG_LICENSE_RATE = WORKS + f"""
select {AS_OF} as time, case when count(*) = 0 then null
       else count(best_license)::double / count(*) end as license_rate
from works
"""

OA_RATES_BY_PUBLISHER_YEAR = WORKS + f"""
select p as publisher, y as year, count(*) as num_dois, count(*) filter (where oa_status <> 'closed') as num_oa,
       (count(*) filter (where oa_status <> 'closed'))::double / count(*) as oa_rate
from (select {CORPUS_CASE} as p, try_cast(trim(year) as integer) as y, oa_status from works
      where oa_status is not null)
where p is not null and y <= 2024 group by 1, 2
"""

LICENSE_SHARE_BY_JOURNAL = WORKS + """
select journal_issn_l as issn_l, count(*) as num_dois, count(best_license) as num_licensed,
       count(*) filter (where starts_with(best_license, 'cc-by')) as num_cc_by,
       count(best_license)::double / count(*) as license_share
from works where journal_issn_l is not null group by 1
"""

SYNC_ARTICLES_BY_JOURNAL_REPO = WORKS + """
select journal_issn_l as issn_l, endpoint_id, count(distinct doi) as num_articles
from locations where journal_issn_l is not null and endpoint_id is not null group by 1, 2
"""

SYNC_OA_RATES_BY_JOURNAL_YEAR = WORKS + """
select journal_issn_l as issn_l, try_cast(trim(year) as integer) as year, oa_status, count(*) as num_dois
from works
where journal_issn_l is not null and year is not null and oa_status is not null
  and try_cast(trim(year) as integer) <= 2024
group by 1, 2, 3
"""

OA_RATES_BY_JOURNAL_YEAR = WORKS + """
, counts as (
  select journal_issn_l as issn_l, try_cast(trim(year) as integer) as year, oa_status, count(*) as n
  from works
  where journal_issn_l is not null and year is not null and oa_status is not null
    and try_cast(trim(year) as integer) <= 2024
  group by 1, 2, 3
)
select issn_l, year, sum(n)::bigint as num_dois,
  coalesce(sum(n) filter (where oa_status = 'gold'), 0)::bigint as num_gold,
  coalesce(sum(n) filter (where oa_status = 'green'), 0)::bigint as num_green,
  coalesce(sum(n) filter (where oa_status = 'hybrid'), 0)::bigint as num_hybrid,
  coalesce(sum(n) filter (where oa_status = 'bronze'), 0)::bigint as num_bronze,
  coalesce(sum(n) filter (where oa_status = 'closed'), 0)::bigint as num_closed,
  (sum(n) - coalesce(sum(n) filter (where oa_status = 'closed'), 0))::double / sum(n) as oa_rate
from counts group by 1, 2
"""

REPLACE_OA_JOURNAL_YEARS = WORKS + """
select distinct journal_issn_l as issn_l, year from works
where journal_is_oa and journal_issn_l is not null and year is not null
"""

REPLACE_DOAJ_JOURNAL_YEARS = WORKS + """
select distinct journal_issn_l as issn_l, year from works
where journal_is_in_doaj and journal_issn_l is not null and year is not null
"""

JOURNAL_OA_START_YEAR = WORKS + """
, pub_years as (
  select distinct journal_issn_l as issn_l, try_cast(trim(year) as integer) as year from works
  where journal_issn_l is not null and year is not null and oa_status is not null
    and try_cast(trim(year) as integer) <= 2024
), oa_years as (
  select distinct journal_issn_l as issn_l, try_cast(trim(year) as integer) as year from works
  where journal_is_oa and journal_issn_l is not null and year is not null
), flagged as (
  select p.issn_l, p.year, o.year is not null as is_oa_year
  from pub_years p left join oa_years o on p.issn_l = o.issn_l and p.year = o.year
), per as (
  select issn_l, max(year) as last_year, max(year) filter (where not is_oa_year) as last_closed
  from flagged group by 1
)
select f.issn_l, min(f.year)::integer as oa_year
from flagged f join per p on f.issn_l = p.issn_l
where p.last_closed is null or (p.last_closed < p.last_year and f.year > p.last_closed)
group by 1
"""

GREEN_OA_COVERAGE_BY_ENDPOINT = WORKS + """
select e.id as endpoint_id, e.repo_name,
  (select count(distinct l.doi) from locations l where l.endpoint_id = e.id and l.doi is not null) as dois_located,
  (select count(distinct w.doi) from works w where w.best_endpoint_id = e.id and w.doi is not null) as dois_best,
  (select count(distinct lower(s.doi)) from repo_scrapes s where s.endpoint_id = e.id and s.doi is not null)
    as dois_scraped
from repo_endpoints e
"""

WORK_PAYLOAD_REJECTS = WORKS + """
select id from payloads where id not in (select id from works)
"""

PMC_COVERAGE_BY_JOURNAL_YEAR = WORKS + """
select journal_issn_l as issn_l, try_cast(trim(year) as integer) as year, count(*) as num_dois,
  count(*) filter (where lower(doi) in (select lower(doi) from pmc_id_map where doi is not null)) as num_in_pmc,
  (count(*) filter (where lower(doi) in (select lower(doi) from pmc_id_map where doi is not null)))::double
    / count(*) as pmc_share
from works
where journal_issn_l is not null and try_cast(trim(year) as integer) <= 2024
group by 1, 2
"""

PMC_IDS_WITHOUT_WORKS = """
select pmcid, doi from pmc_id_map m
where doi is not null and not exists (select 1 from pub p where lower(p.id) = lower(m.doi))
"""

APPROX_ARTICLES_BY_JOURNAL_REPO = WORKS + """
select journal_issn_l as issn_l, endpoint_id, count(distinct doi)::double as approx_articles
from locations where journal_issn_l is not null and endpoint_id is not null group by 1, 2
"""

# ---------------------------------------------------------------------------------------------- feeds

FLOOR = "TIMESTAMP '1043-01-01 00:00:00'"

EXPORT_WEEKLY_CHANGEFILE = f"""
select response_jsonb as data from pub
where response_jsonb is not null and updated > {FLOOR}
  and last_changed_date between {AS_OF} - interval 9 day and {AS_OF}
"""

CHANGEFILE_MANIFEST = f"""
select 'changed_dois_with_versions_2024-01-22T000000_to_2024-01-31T000000.jsonl' as name,
  count(*) as lines, coalesce(sum(strlen(response_jsonb) + 1), 0)::bigint as bytes,
  {AS_OF} as updated
from pub
where response_jsonb is not null and updated > {FLOOR}
  and last_changed_date between {AS_OF} - interval 9 day and {AS_OF}
"""

_STAGED = f"""
staged as (
  select p.id, p.updated, p.last_changed_date, p.response_jsonb
  from pub p left join export_marks m on p.id = m.id
  where p.last_changed_date between {AS_OF} - interval 2 day and {AS_OF} and p.updated > {FLOOR}
    and (m.last_exported_update is null or m.last_exported_update < p.last_changed_date)
)"""

EXPORT_DAILY_CHANGEFILE = f"""
with {_STAGED}
select id, updated, last_changed_date, response_jsonb as data from staged where response_jsonb is not null
"""

ADVANCE_EXPORT_MARKS = f"""
with {_STAGED}
select id, last_exported_update from export_marks where id not in (select id from staged)
union all
select id, last_changed_date as last_exported_update from staged
"""

_STATUS_PRESENT = ("json_valid(response_jsonb) and json_type(response_jsonb) = 'OBJECT' "
                   "and ltrim(response_jsonb) like '{%' and rtrim(response_jsonb) like '%}' "
                   "and json_extract_string(response_jsonb, '$.oa_status') is not null")

EXPORT_SNAPSHOT = f"""
select response_jsonb as data from pub where response_jsonb is not null and {_STATUS_PRESENT}
"""

EXPORT_DAILY_SNAPSHOT = EXPORT_SNAPSHOT

EXPORT_RAW_METADATA_SNAPSHOT = """
select crossref_api_raw_new as data from pub where crossref_api_raw_new is not null
"""

EXPIRED_CHANGE_FILES = """
with names as (
  select distinct file_name as name, regexp_extract(file_name, '^(.*)_[^_]*$', 1) as feed from api_changes
)
select feed, name from (
  select feed, name, row_number() over (partition by feed order by name desc) as r from names
) where r > 2
"""

NEXT_CHANGEFILE_SIZE = f"""
select {AS_OF} as time, TIMESTAMP '2024-02-01 08:00:00' as next_export, count(*) as num_dois
from pub
where updated > {FLOOR}
  and last_changed_date between TIMESTAMP '2024-02-01 08:00:00' - interval 9 day and TIMESTAMP '2024-02-01 08:00:00'
"""

RECENT_WORK_UPDATES = f"""
select id, updated, response_jsonb as data from pub
where response_jsonb is not null and updated > {FLOOR}
  and updated between {AS_OF} - interval 2 day and {AS_OF}
"""

# ---------------------------------------------------------------------------------------------- queues

STATUS_TRANSITIONS_TRAILING_8H = f"""
select {AS_OF} as time, oa_status_before, oa_status_after, count(distinct id) as num_dois
from refresh_results
where refresh_time between {AS_OF} - interval 8 hour and {AS_OF}
  and oa_status_before is not null and oa_status_after is not null
group by 2, 3
"""

QUEUE_VOLATILITY = f"""
with w(window_hours) as (values (48), (2))
select {AS_OF} as time, w.window_hours,
  (select count(*) from work_queue q where q.queue = 'pub_queue' and q.started is null
     and q.finished > {AS_OF} - w.window_hours * interval 1 hour and q.finished <= {AS_OF}) as updated,
  (select count(*) from pub p join work_queue q on p.id = q.id
   where q.queue = 'pub_queue'
     and q.finished > {AS_OF} - w.window_hours * interval 1 hour and q.finished <= {AS_OF}
     and p.last_changed_date > {AS_OF} - w.window_hours * interval 1 hour and p.last_changed_date <= {AS_OF})
    as changed
from w
"""

REFRESH_PRIORITY_HISTOGRAM = """
select ceil(priority * 10) / 10 as priority, count(*) as count
from work_queue where queue = 'pub_refresh_queue' group by 1
"""

OVERDUE_REFRESH_FRACTION = f"""
with h as (
  select ceil(priority * 10) / 10 as priority, count(*) as count
  from work_queue where queue = 'pub_refresh_queue' group by 1
)
select {AS_OF} as time,
  case when sum(count) filter (where priority > 1) is null then null
       else (sum(count) filter (where priority > 1))::double / sum(count) end as overdue_fraction
from h
"""

PDF_VALIDITY_COUNTS = f"""
select {AS_OF} as time, count(*) as num_urls,
  count(*) filter (where is_pdf is null or is_pdf) as num_valid_pdfs,
  count(*) filter (where is_pdf is null or http_status is not null) as num_responses,
  count(*) filter (where is_pdf is null or http_status = 200) as num_200,
  count(*) filter (where is_pdf is null) as num_unchecked_pdfs,
  count(*) filter (where is_pdf = false) as num_invalid_pdfs
from pdf_checks
"""

QUEUE_THROUGHPUT = f"""
with q(queue) as (values ('pub_refresh_queue'), ('pub_queue'), ('page_green_scrape_queue'), ('pdf_url_check_queue'))
select {AS_OF} as time, q.queue,
  (select count(*) from work_queue w where w.queue = q.queue
     and w.finished > {AS_OF} - interval 8 hour and w.finished <= {AS_OF})::double / 8 as finished_per_hour
from q
"""

EXPIRE_QUEUE_CLAIMS = f"""
select id, queue, case when started < {AS_OF} - interval 8 hour then null else started end as started,
       finished, priority
from work_queue
"""

RELEASE_QUEUE_CLAIMS = """
select id, queue,
  case when queue in ('pub_queue', 'pub_refresh_queue', 'pub_refresh_queue_aux', 'page_green_scrape_queue',
                      'pdf_url_check_queue') then null else started end as started,
  finished, priority
from work_queue
"""

STALE_CLAIMS_BY_QUEUE = f"""
select queue, count(*) as rows, count(started) as claimed,
  count(*) filter (where started < {AS_OF} - interval 8 hour) as stale, min(started) as oldest_started
from work_queue group by 1
"""

# ---------------------------------------------------------------------------------------------- scrapes

_WIN8 = f"scrape_updated > {AS_OF} - interval 8 hour and scrape_updated <= {AS_OF}"

GREEN_SCRAPE_RATES = f"""
select {AS_OF} as time, count(*)::double / 8 as pages_scraped_per_hour,
  sum(case when error is not null and length(error) > 0 and not contains(error, 'status_code=403') then 1 else 0 end)
    ::double / 8 as errors_per_hour,
  (sum(case when error is not null and length(error) > 0 and not contains(error, 'status_code=403') then 1 else 0
   end)::double / 8) / greatest(count(*)::double / 8, 1) as error_rate
from repo_scrapes where {_WIN8}
"""

GREEN_SCRAPE_RATES_BY_ENDPOINT = f"""
select {AS_OF} as time, endpoint_id, count(*)::double / 8 as pages_scraped_per_hour,
  (count(*) filter (where error is not null and length(error) > 0))::double / 8 as errors_per_hour,
  ((count(*) filter (where error is not null and length(error) > 0))::double / 8)
    / greatest(count(*)::double / 8, 1) as error_rate
from repo_scrapes where {_WIN8}
group by endpoint_id having count(*) filter (where error is not null and length(error) > 0) > 0
"""


def _breakdown(source: str, dims: list[tuple[str, str]], time_col: str = "scrape_updated") -> str:
    parts = []
    for w in (2, 8):
        for name, expr in dims:
            parts.append(f"select {AS_OF} as time, {w} as window_hours, '{name}' as dimension, "
                         f"{expr} as value, count(*) as count from {source} "
                         f"where {time_col} > {AS_OF} - interval {w} hour and {time_col} <= {AS_OF} group by 4")
    return "\nunion all\n".join(parts)


_FLAGS = [("has_pdf", "case when scrape_pdf_url is not null then 'true' else 'false' end"),
          ("has_metadata_url", "case when scrape_metadata_url is not null then 'true' else 'false' end")]

GREEN_SCRAPE_BREAKDOWNS = _breakdown(
    "repo_scrapes", [("scrape_version", "scrape_version"), ("scrape_license", "scrape_license")] + _FLAGS)

_PUB_STATUS = ("case when json_valid(response_jsonb) and json_type(response_jsonb) = 'OBJECT' "
               "and ltrim(response_jsonb) like '{%' and rtrim(response_jsonb) like '%}' "
               "then json_extract_string(response_jsonb, '$.oa_status') end")
_PUB_PUBLISHER = _PUB_STATUS.replace("$.oa_status", "$.publisher")

HYBRID_SCRAPE_BREAKDOWNS = _breakdown(
    "pub", [("scrape_evidence", "scrape_evidence"), ("scrape_license", "scrape_license")] + _FLAGS
    + [("oa_status", _PUB_STATUS)])

PUBLISHER_STATUS_BY_WINDOW = f"""
with recent as (
  select scrape_updated, {_PUB_PUBLISHER} as publisher, {_PUB_STATUS} as oa_status from pub
  where scrape_updated > {AS_OF} - interval 14 day and scrape_updated <= {AS_OF}
), named as (
  select scrape_updated, {SCRAPE_CASE} as publisher, oa_status from recent
), kept as (
  select * from named where publisher is not null and publisher <> 'other' and oa_status is not null
), w(window_days) as (values (1), (3), (7), (14))
select {AS_OF} as time, w.window_days, k.publisher, k.oa_status,
  sum(case when k.scrape_updated > {AS_OF} - w.window_days * interval 1 day then 1 else 0 end)::bigint
    as num_articles
from kept k, w group by 2, 3, 4
"""

ENDPOINT_SCRAPE_HEALTH = f"""
select e.id as endpoint_id, e.repo_name,
  count(s.page_id) filter (where s.scrape_updated > {AS_OF} - interval 14 day and s.scrape_updated <= {AS_OF})
    as pages_14d,
  count(s.page_id) filter (where s.scrape_updated > {AS_OF} - interval 14 day and s.scrape_updated <= {AS_OF}
                             and s.error is not null and length(s.error) > 0) as errors_14d,
  case when count(s.page_id) filter (where s.scrape_updated > {AS_OF} - interval 14 day
                                       and s.scrape_updated <= {AS_OF}) = 0 then null
       else (count(s.page_id) filter (where s.scrape_updated > {AS_OF} - interval 14 day
              and s.scrape_updated <= {AS_OF} and s.scrape_pdf_url is not null))::double
            / count(s.page_id) filter (where s.scrape_updated > {AS_OF} - interval 14 day
                                         and s.scrape_updated <= {AS_OF}) end as pdf_share,
  max(s.scrape_updated) filter (where s.scrape_updated <= {AS_OF}) as last_scrape
from repo_endpoints e left join repo_scrapes s on s.endpoint_id = e.id
group by 1, 2
"""

PROXY_REQUEST_RATE = f"""
select {AS_OF} - interval 12 hour as window_start, {AS_OF} as window_end,
  (count(*) // 12)::bigint as requests_per_hour
from repo_scrapes
where scrape_updated > {AS_OF} - interval 12 hour and scrape_updated <= {AS_OF}
  and (error is null or length(error) = 0)
"""

# ---------------------------------------------------------------------------------------------- directory

_SOURCE = """
src as (
  select nullif(journal_title, '') as title, nullif(alternative_title, '') as alt_title,
         nullif(issn_print, '') as issn, nullif(eissn_online, '') as e_issn,
         try_cast(trim(nullif(oa_start_year, '')) as integer) as year, nullif(journal_license, '') as license
  from doaj_csv
  where nullif(journal_title, '') is not null or nullif(issn_print, '') is not null
     or nullif(eissn_online, '') is not null
)"""

MATCH_DOAJ_JOURNALS = f"""
with {_SOURCE}, t as (select * from doaj_journals)
select t.title, t.alt_title, t.issn, t.e_issn, t.year, t.license,
       s.title as src_title, s.alt_title as src_alt_title, s.issn as src_issn, s.e_issn as src_e_issn,
       s.year as src_year, s.license as src_license
from t join src s on t.issn = s.issn or t.e_issn = s.e_issn
  or (t.title = s.title and t.issn is not distinct from s.issn and t.e_issn is not distinct from s.e_issn)
"""

_RECONCILED = f"""
with {_SOURCE},
t as (select row_number() over () as tid, * from doaj_journals),
s as (select row_number() over () as sid, * from src),
pairs as (
  select t.tid, s.sid,
    case when t.issn = s.issn then 1 when t.e_issn = s.e_issn then 2 else 3 end as rank_
  from t join s on t.issn = s.issn or t.e_issn = s.e_issn
    or (t.title = s.title and t.issn is not distinct from s.issn and t.e_issn is not distinct from s.e_issn)
),
ranked as (
  select p.tid, s.title, s.alt_title, s.year, s.license,
    row_number() over (partition by p.tid order by p.rank_, s.title nulls last, s.alt_title nulls last,
                       s.issn nulls last, s.e_issn nulls last, s.year nulls last, s.license nulls last) as r
  from pairs p join s on p.sid = s.sid
),
reconciled as (
  select w.title, w.alt_title, t.issn, t.e_issn, w.year, w.license
  from t join ranked w on w.tid = t.tid and w.r = 1
  union all
  select title, alt_title, issn, e_issn, year, license from s where sid not in (select sid from pairs)
)"""

RECONCILE_DOAJ_JOURNALS = _RECONCILED + """
select * from reconciled
"""

LOG_DOAJ_DIRECTORY_CHANGES = _RECONCILED + f"""
select {AS_OF} as update_time, 'XXXX-XXXX' as issn, null::integer as old_year, null::integer as new_year
union all
select {AS_OF}, coalesce(o.issn, n.issn), o.year, n.year
from (select issn, year from doaj_journals where issn is not null) o
full join (select issn, year from reconciled where issn is not null) n on o.issn = n.issn
where o.year is distinct from n.year
union all
select {AS_OF}, coalesce(o.e_issn, n.e_issn), o.year, n.year
from (select e_issn, year from doaj_journals where e_issn is not null) o
full join (select e_issn, year from reconciled where e_issn is not null) n on o.e_issn = n.e_issn
where o.year is distinct from n.year
"""

# ---------------------------------------------------------------------------------------------- identifiers

LOAD_PMC_LOOKUP = """
select lower(doi) as doi, lower(pmcid) as pmcid, release_date from pmc_id_map
"""

PMC_PUBLISHED_DATES = """
select lower(m.pmcid) as pmcid, s.record_timestamp as published_date
from pmc_id_map m join repo_scrapes s
  on s.pmh_id = 'oai:pmc.archive.example:' || replace(lower(m.pmcid), 'pmc', '')
where m.release_date = 'live' and s.record_timestamp is not null
  and s.endpoint_id in (select id from repo_endpoints where repo_name = 'Central Biomedical Archive')
"""

LOAD_PMC_PUBLISHED_VERSIONS = """
select distinct 'pmc' || substr(pmcid, 4) as pmcid from pmc_id_map
where release_date = 'live' and pmcid like 'PMC%' and length(pmcid) > 3
"""

# ---------------------------------------------------------------------------------------------- request logs

REQUESTS = """
with requests as (
  select try_cast(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})-[0-9]{2}\\.tsv\\.gz$', 1) as date) as day,
         try_cast(nullif(regexp_extract(line, '[0-9]+\\s+([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1),
                         '') as timestamp) as time,
         regexp_extract(line, '.*"doi": "([^"]*)"', 1) as doi,
         regexp_matches(line, '.*"doi": "([^"]*)"') as has_doi
  from request_log
  where contains(line, 'logthis:') and contains(line, '"email": "api-client@example.org"')
), good as (
  select day, time, doi from requests where has_doi and time is not null and day is not null
)
"""

LOAD_REQUEST_LOGS = REQUESTS + "select day, time, doi from good"
STREAM_REQUEST_LOG = LOAD_REQUEST_LOGS

EARLIEST_MISSING_LOG_DAY = REQUESTS + """
select min(d)::date as day
from (select unnest(generate_series(DATE '2019-01-01', DATE '2019-09-29', interval 1 day))::date as d)
where d not in (select day from good)
"""

TOP_REQUESTED_DOIS_BY_MONTH = REQUESTS + """
select month, rank::integer as rank, doi, requests from (
  select month, doi, requests, row_number() over (partition by month order by requests desc, doi) as rank
  from (select date_trunc('month', day)::date as month, lower(doi) as doi, count(*) as requests
        from good group by 1, 2)
) where rank <= 10
"""

APPROX_TOP_REQUESTED_DOIS = REQUESTS + """
select lower(doi) as doi, count(*) as est_requests from good group by 1
having count(*) >= 0.01 * (select count(*) from good)
"""

APPROX_DISTINCT_DOIS_REQUESTED_BY_MONTH = REQUESTS + """
select date_trunc('month', day)::date as month, count(distinct lower(doi)) as approx_dois from good group by 1
"""

SYNC_JOURNAL_REQUESTS_BY_MONTH = WORKS.rstrip() + """
""" + REQUESTS.replace("with requests as", ", requests as", 1) + """
select date_trunc('month', g.day)::date as month, w.journal_issn_l as issn_l, count(*) as requests
from good g join works w on lower(g.doi) = lower(w.doi)
where w.journal_issn_l is not null group by 1, 2
"""

REQUESTS_BY_OA_STATUS_MONTH = WORKS.rstrip() + """
""" + REQUESTS.replace("with requests as", ", requests as", 1) + """
select date_trunc('month', g.day)::date as month,
  case when w.doi is null then 'unmatched' else coalesce(w.oa_status, 'null') end as oa_status, count(*) as requests
from good g left join works w on lower(g.doi) = lower(w.doi)
group by 1, 2
"""

STREAM_REQUEST_COUNTS_BY_HOUR = REQUESTS + """
select date_trunc('hour', time) as window_start, count(*) as requests, count(distinct lower(doi)) as distinct_dois
from good group by 1
"""

STREAM_GREEN_SCRAPE_RATES = """
with hours as (
  select distinct date_trunc('hour', scrape_updated) - (k * interval 1 hour) as window_start
  from repo_scrapes, range(8) r(k) where scrape_updated is not null
)
select h.window_start, h.window_start + interval 8 hour as window_end, count(*) as pages,
  count(*) filter (where s.error is not null and length(s.error) > 0 and not contains(s.error, 'status_code=403'))
    as errors,
  ((count(*) filter (where s.error is not null and length(s.error) > 0
     and not contains(s.error, 'status_code=403')))::double / 8) / greatest(count(*)::double / 8, 1) as error_rate
from hours h join repo_scrapes s
  on s.scrape_updated >= h.window_start and s.scrape_updated < h.window_start + interval 8 hour
group by 1, 2
"""

STREAM_DAILY_CHANGE_FEED = f"""
select p.id, p.last_changed_date, p.response_jsonb as data
from pub p left join export_marks m on p.id = m.id
where p.last_changed_date is not null and p.updated > {FLOOR} and p.response_jsonb is not null
  and (m.last_exported_update is null or m.last_exported_update < p.last_changed_date)
"""

# ---------------------------------------------------------------------------------------------- history

def _valid(j: str = "j") -> str:
    """The work-record validity rules over a JSON text column named ``j``."""
    return f"""json_valid(j) and json_type(j) = 'OBJECT' and ltrim(j) like '{{%' and rtrim(j) like '%}}'
    and {_bool_ok(_s('is_oa'))} and {_bool_ok(_s('journal_is_oa'))} and {_bool_ok(_s('journal_is_in_doaj'))}
    and ({_s('data_standard')} is null or try_cast(trim({_s('data_standard')}) as bigint) is not null)
    and {_date_ok(_s('published_date'))} and {_ts_ok(_s('updated'))}
    and (coalesce(json_type(j, '$.best_oa_location'), 'NULL') <> 'OBJECT' or {_loc_ok("'$.best_oa_location'")})
    and (coalesce(json_type(j, '$.first_oa_location'), 'NULL') <> 'OBJECT' or {_loc_ok("'$.first_oa_location'")})
    and not exists (select 1 from range(10) r(i)
                    where json_type(j, {_LOC_I}) = 'OBJECT' and not {_loc_ok(_LOC_I)})
    and not exists (select 1 from range(10) r(i)
                    where json_type(j, {_AUTH_I}) = 'OBJECT'
                      and not {_bool_ok(f"json_extract_string(j, {_AUTH_I} || '.\"authenticated-orcid\"')")})"""


def _typed_list(kind: str) -> str:
    if kind == "loc":
        path = "'$.oa_locations[' || i || ']'"

        def leaf(k):
            return f"json_extract_string(j, {path} || '.{k}')"
        fields = [f"updated := try_cast(trim({leaf('updated')}) as timestamp)"]
        fields += [f"{k} := {leaf(k)}" for k in ["url", "url_for_pdf", "url_for_landing_page", "evidence",
                                                    "license", "version", "host_type"]]
        fields += [f"is_best := {_to_bool(leaf('is_best'))}", f"pmh_id := {leaf('pmh_id')}",
                   f"endpoint_id := {leaf('endpoint_id')}",
                   f"oa_date := try_cast(trim({leaf('oa_date')}) as date)"]
    else:
        path = "'$.z_authors[' || i || ']'"

        def leaf(k):
            return f"json_extract_string(j, {path} || '.{k}')"
        fields = [f"given := {leaf('given')}", f"family := {leaf('family')}", f"ORCID := {leaf('ORCID')}",
                  f"authenticated_orcid := {_to_bool(leaf(chr(34) + 'authenticated-orcid' + chr(34)))}"]
    return (f"coalesce((select list(struct_pack({', '.join(fields)}) order by i) from range(10) r(i) "
            f"where json_type(j, {path}) = 'OBJECT'), [])")


VERSIONS = f"""
with lines as (
  select file_name, line_no, replace(line, '\\\\', '\\') as j
  from api_changes where line is not null and not regexp_full_match(line, '\\s*')
), typed as (
  select file_name, line_no, {_s('doi')} as doi, try_cast(trim({_s('updated')}) as timestamp) as updated,
    {_to_bool(_s('is_oa'))} as is_oa, {_s('oa_status')} as oa_status, {_s('journal_issn_l')} as journal_issn_l,
    json_extract_string(j, '$.best_oa_location.url') as best_url, {_s('title')} as title, {_s('genre')} as genre,
    {_s('publisher')} as publisher, {_s('journal_name')} as journal_name, {_s('journal_issns')} as journal_issns,
    try_cast(trim({_s('published_date')}) as date) as published_date,
    {_typed_list('loc')} as oa_locations, {_typed_list('author')} as authors, j as json_data
  from lines where {_valid()}
), versions as (
  select * exclude (rn, file_name, line_no) from (
    select *, row_number() over (partition by doi, updated order by file_name desc, line_no desc) as rn
    from typed where doi is not null and updated is not null
  ) where rn = 1
)
"""

_TRACKED = ["oa_status", "best_url", "oa_locations", "title", "genre", "publisher", "journal_name", "authors",
            "journal_issns", "journal_issn_l", "published_date"]

# Selected columns of the version history (the nested columns are checked through the jobs above).
BUILD_WORK_HISTORY_KEYS = VERSIONS + "select doi, updated, oa_status, is_oa, title from versions"

WORKS_AS_OF = VERSIONS + """
select doi, updated, oa_status, is_oa, journal_issn_l, best_url from (
  select *, row_number() over (partition by doi order by updated desc) as r
  from versions where updated <= TIMESTAMP '2024-01-15 00:00:00'
) where r = 1
"""

VERSION_FIELD_CHANGES = VERSIONS + f"""
, linked as (
  select *, {', '.join(f'lag({c}) over w as prev_{c}' for c in _TRACKED)},
    lag(updated) over w as previous_updated
  from versions window w as (partition by doi order by updated)
)
select doi, updated, previous_updated,
  list_filter([{', '.join(f"case when {c} is distinct from prev_{c} then '{c}' end" for c in _TRACKED)}],
              lambda x: x is not null) as changed_fields
from linked where previous_updated is not null
"""

BECAME_OA_BY_WEEK = VERSIONS + """
, linked as (
  select doi, updated, is_oa, lag(is_oa) over w as prev_is_oa, row_number() over w as n
  from versions window w as (partition by doi order by updated)
)
select date_trunc('week', updated) as week_start, count(*) as became_oa, count(distinct doi) as dois
from linked where n > 1 and is_oa and not coalesce(prev_is_oa, false)
group by 1
"""

_OLD = "updated <= TIMESTAMP '2024-01-24 00:00:00'"
_NEW = f"updated > TIMESTAMP '2024-01-24 00:00:00' and updated <= {AS_OF}"

WEEKLY_CHANGE_STATS = VERSIONS + f"""
, new_v as (
  select * from (select *, row_number() over (partition by doi order by updated desc) as r from versions
                 where {_NEW}) where r = 1
), old_v as (
  select * from (select *, row_number() over (partition by doi order by updated desc) as r from versions
                 where {_OLD}) where r = 1
)
select {AS_OF} as time, count(*) as num_changed, count(*) filter (where o.doi is null) as num_new_dois,
  count(*) filter (where o.doi is not null and not coalesce(o.is_oa, false) and coalesce(n.is_oa, false))
    as num_became_oa,
  count(*) filter (where o.doi is not null and coalesce(o.is_oa, false) and not coalesce(n.is_oa, false))
    as num_became_closed,
  {', '.join(f'count(*) filter (where o.doi is not null and o.{c} is distinct from n.{c}) as num_changed_{c}'
             for c in _TRACKED)}
from new_v n left join old_v o on n.doi = o.doi
"""


PAYLOAD_QUALITY_COUNTS = WORKS + f"""
select {AS_OF} as time, (select count(*) from pub) as rows,
  (select count(*) from pub where response_jsonb is null) as null_payloads,
  (select count(*) from payloads) - (select count(*) from works) as rejected_payloads,
  (select count(*) from pub where updated is null or updated <= {FLOOR}) as sentinel_updated,
  (select count(*) from pub where last_changed_date > {AS_OF}) as changed_after_run,
  (select count(*) from works where oa_status is null) as missing_status,
  (select count(*) from works where try_cast(trim(year) as integer) > 2024) as future_years
"""


# Jobs with a reference statement, by job name.
_RECENT_WORKS = WORKS.replace("response_jsonb is not null", f"""response_jsonb is not null and updated > {FLOOR}
  and updated between {AS_OF} - interval 2 day and {AS_OF}""")

INGEST_WORK_UPDATES = _RECENT_WORKS + """
, batch as (select doi, updated, is_oa, oa_status, j as json_data from works)
select 'live' as target, doi, updated, is_oa, oa_status, json_data from api_live l
where not exists (select 1 from batch b where b.doi = l.doi)
union all select 'live', * from batch
union all select 'history', doi, updated, record.is_oa, record.oa_status, record.json_data from api_history h
where not exists (select 1 from batch b where b.doi = h.doi and b.updated = h.updated)
union all select 'history', * from batch
"""

LIVE_TABLE_GAPS = _RECENT_WORKS + f"""
, due as (select * from pub where response_jsonb is not null and updated > {FLOOR} and updated <= {AS_OF})
select d.id as doi, case when l.doi is null then 'missing' when l.updated > d.updated then 'ahead' else 'stale' end as gap,
  d.updated as pub_updated, l.updated as live_updated, exists (select 1 from works w where w.id = d.id) as mended
from due d left join api_live l on l.doi = d.id where l.doi is null or l.updated is distinct from d.updated
union all
select doi, 'orphan', null, updated, false from api_live l where not exists (select 1 from pub p where p.id = l.doi)
"""

OA_STATUS_PERIODS = """
with versions as (
  select doi, updated, record.oa_status as oa_status,
    row_number() over (partition by doi order by updated nulls first, record.oa_status nulls first) as n from api_history
), marked as (
  select *, n = 1 or oa_status is distinct from lag(oa_status) over (partition by doi order by n) as starts from versions
), numbered as (select *, sum(starts::int) over (partition by doi order by n) as run from marked),
periods as (select doi, run, min(oa_status) as oa_status, min(updated) as valid_from, count(*) as versions
  from numbered group by doi, run)
select doi, oa_status, valid_from, lead(valid_from) over (partition by doi order by run) as valid_to, versions from periods
"""

QUEUE_UPKEEP_CYCLE = f"""
select id, queue, case when queue in ('pub_queue', 'pub_refresh_queue', 'pub_refresh_queue_aux', 'page_green_scrape_queue',
    'pdf_url_check_queue') or started < {AS_OF} - interval 7 hour then null else started end as started, finished, priority
from work_queue
"""

# With one mark per work, the first daily run whose two days hold an unexported change publishes it.
CATCH_UP_DAILY_FEEDS = f"""
with runs as (select {AS_OF} - to_days(d::int) as run_time from range(7) r(d))
select min(r.run_time) as run_time, p.id, p.last_changed_date, p.response_jsonb as data
from pub p left join export_marks m on p.id = m.id
join runs r on p.last_changed_date between r.run_time - interval 2 day and r.run_time
where p.updated > {FLOOR} and p.response_jsonb is not null
  and (m.last_exported_update is null or m.last_exported_update < p.last_changed_date)
group by all
"""

UPDATE_RUN_LEDGER = """
with e as (select * from run_events where time <= timestamp '2019-10-01 00:00:00'),
s as (select log_date, min(time) as first_start, max(time) as started from e where event = 'started' group by log_date)
select s.log_date, s.started, f.finished,
       f.finished is null and s.started > timestamp '2019-09-30 23:00:00' as in_progress
from s left join lateral (
  select max(time) as finished from e
  where e.event = 'finished' and e.log_date = s.log_date and e.time >= s.first_start) f on true
"""

CLOSED_WORKS_WITH_REPOSITORY_PDF = """
select p.id, count(*) as pages, count(distinct s.endpoint_id) as endpoints, coalesce(bool_or(s.scrape_version = 'publishedVersion'), false) as published
from pub p join repo_scrapes s on lower(s.doi) = lower(p.id)
where json_valid(p.response_jsonb) and json_type(p.response_jsonb) = 'OBJECT'
  and json_extract_string(p.response_jsonb, '$.oa_status') = 'closed' and s.scrape_pdf_url is not null and coalesce(s.error, '') = ''
group by p.id
"""


def _issn(expr: str) -> str:
    return f"nullif(upper(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')), '')"


DIRECTORY_START_YEAR_CONFLICTS = WORKS + f"""
, listed as (select {_issn('i')} as issn, min(year) as oa_year from (select unnest([issn, e_issn]) as i, year from doaj_journals) group by 1
             having {_issn('any_value(i)')} is not null and min(year) is not null),
named as (select distinct id, try_cast(trim(year) as integer) as year, oa_status, {_issn('i')} as issn
          from (select id, year, oa_status, unnest([journal_issn_l] || coalesce(string_split(journal_issns, ','), [])) as i from works))
select n.issn, l.oa_year, count(*) as num_dois, count(*) filter (where n.oa_status = 'closed') as num_closed
from named n join listed l on l.issn = n.issn and n.year >= l.oa_year and n.year <= 2024 group by all having num_closed > 0
"""

BACKFILL_CORPUS_METRICS = f"""
with runs as (select {AS_OF} - to_days(d::int) as time from range(31) r(d)),
latest as (select r.time, h.record, row_number() over (partition by r.time, h.doi order by h.updated desc) as n
           from runs r join api_history h on h.updated <= r.time),
works as (select time, record.oa_status as oa_status, record.publisher as publisher, record.best_oa_location as best from latest where n = 1),
named as (select *, {CORPUS_CASE} as name from works)
select time, 'log_oa_rates' as series, coalesce(oa_status, 'null') as oa_status, null as detail, count(*)::double as value from works group by all
union all select time, 'log_oa_rates_by_publisher', oa_status, name, count(*) from named where oa_status is not null and name is not null group by all
union all select time, 'log_version_rates', coalesce(oa_status, 'null'), coalesce(best.version, 'null'), count(*) from works group by all
union all select r.time, 'log_license_rate', null, null, count(best.license) / nullif(count(w.time), 0)
  from runs r left join works w on w.time = r.time group by r.time
"""

REFRESH_RATES_AFTER_INGEST = _RECENT_WORKS + """
, live as (select journal_issn_l, year, oa_status from api_live l where not exists (select 1 from works w where w.doi = l.doi)
           union all select journal_issn_l, year, oa_status from works),
both_tables as (select 0 as run, journal_issn_l, year, oa_status from api_live union all select 1, * from live),
counts as (select journal_issn_l as issn_l, try_cast(trim(year) as integer) as year, oa_status,
             nullif(count(*) filter (where run = 0), 0) as old_num_dois, nullif(count(*) filter (where run = 1), 0) as new_num_dois
           from both_tables where journal_issn_l is not null and oa_status is not null and try_cast(trim(year) as integer) <= 2024 group by all)
select * from counts where old_num_dois is distinct from new_num_dois
"""

ROTATE_DAILY_SNAPSHOTS = f"""
with runs as (select {AS_OF} - to_days(d::int) as run_time from range(2) r(d)),
latest as (select r.run_time, h.doi, h.record, row_number() over (partition by r.run_time, h.doi order by h.updated desc) as n
           from runs r join api_history h on h.updated <= r.run_time)
select run_time, doi, record.json_data as data from latest where n = 1 and record.oa_status is not null and record.json_data is not null
"""


def _csv_file(target: str, sql: str, texts: list[str], others: list[str], order: list[str]) -> str:
    fields = {c: f"coalesce(case when {c} = '' or regexp_matches({c}, '[,\"\\n\\r]') then '\"' || replace({c}, '\"', '\"\"') || '\"' else {c} end, '')"
              for c in texts} | {c: f"coalesce({c}::varchar, '')" for c in others}
    return (f"select '{target}' as target, '{','.join(order)}' as record union all "
            f"select '{target}', {' || chr(44) || '.join(fields[c] for c in order)} from ({sql})")


EXPORT_SERVING_TABLES_CSV = " union all ".join(f"select * from ({part})" for part in [
    _csv_file("sync_articles_by_journal_repo", SYNC_ARTICLES_BY_JOURNAL_REPO, ["issn_l", "endpoint_id"], ["num_articles"],
              ["issn_l", "endpoint_id", "num_articles"]),
    _csv_file("sync_oa_rates_by_journal_year", SYNC_OA_RATES_BY_JOURNAL_YEAR, ["issn_l", "oa_status"], ["year", "num_dois"],
              ["issn_l", "year", "oa_status", "num_dois"]),
    _csv_file("sync_journal_requests_by_month", SYNC_JOURNAL_REQUESTS_BY_MONTH, ["issn_l"], ["month", "requests"], ["month", "issn_l", "requests"]),
    _csv_file("replace_oa_journal_years", REPLACE_OA_JOURNAL_YEARS, ["issn_l", "year"], [], ["issn_l", "year"]),
    _csv_file("replace_doaj_journal_years", REPLACE_DOAJ_JOURNAL_YEARS, ["issn_l", "year"], [], ["issn_l", "year"])])

QUERIES = {
    "closed_works_with_repository_pdf": CLOSED_WORKS_WITH_REPOSITORY_PDF,
    "directory_start_year_conflicts": DIRECTORY_START_YEAR_CONFLICTS,
    "backfill_corpus_metrics": BACKFILL_CORPUS_METRICS,
    "refresh_rates_after_ingest": REFRESH_RATES_AFTER_INGEST,
    "rotate_daily_snapshots": ROTATE_DAILY_SNAPSHOTS,
    "export_serving_tables_csv": EXPORT_SERVING_TABLES_CSV,
    "log_oa_rates": LOG_OA_RATES,
    "classify_publishers": CLASSIFY_PUBLISHERS,
    "log_oa_rates_by_publisher": LOG_OA_RATES_BY_PUBLISHER,
    "log_version_rates": LOG_VERSION_RATES,
    "log_license_rate": LOG_LICENSE_RATE,
    "oa_rates_by_publisher_year": OA_RATES_BY_PUBLISHER_YEAR,
    "license_share_by_journal": LICENSE_SHARE_BY_JOURNAL,
    "approx_articles_by_journal_repo": APPROX_ARTICLES_BY_JOURNAL_REPO,
    "green_oa_coverage_by_endpoint": GREEN_OA_COVERAGE_BY_ENDPOINT,
    "work_payload_rejects": WORK_PAYLOAD_REJECTS,
    "pmc_coverage_by_journal_year": PMC_COVERAGE_BY_JOURNAL_YEAR,
    "pmc_ids_without_works": PMC_IDS_WITHOUT_WORKS,
    "export_weekly_changefile": EXPORT_WEEKLY_CHANGEFILE,
    "changefile_manifest": CHANGEFILE_MANIFEST,
    "export_daily_changefile": EXPORT_DAILY_CHANGEFILE,
    "catch_up_daily_feeds": CATCH_UP_DAILY_FEEDS,
    "update_run_ledger": UPDATE_RUN_LEDGER,
    "advance_export_marks": ADVANCE_EXPORT_MARKS,
    "stream_daily_change_feed": STREAM_DAILY_CHANGE_FEED,
    "export_snapshot": EXPORT_SNAPSHOT,
    "export_daily_snapshot": EXPORT_DAILY_SNAPSHOT,
    "export_raw_metadata_snapshot": EXPORT_RAW_METADATA_SNAPSHOT,
    "expired_change_files": EXPIRED_CHANGE_FILES,
    "next_changefile_size": NEXT_CHANGEFILE_SIZE,
    "recent_work_updates": RECENT_WORK_UPDATES,
    "sync_articles_by_journal_repo": SYNC_ARTICLES_BY_JOURNAL_REPO,
    "sync_oa_rates_by_journal_year": SYNC_OA_RATES_BY_JOURNAL_YEAR,
    "oa_rates_by_journal_year": OA_RATES_BY_JOURNAL_YEAR,
    "replace_oa_journal_years": REPLACE_OA_JOURNAL_YEARS,
    "replace_doaj_journal_years": REPLACE_DOAJ_JOURNAL_YEARS,
    "journal_oa_start_year": JOURNAL_OA_START_YEAR,
    "match_doaj_journals": MATCH_DOAJ_JOURNALS,
    "reconcile_doaj_journals": RECONCILE_DOAJ_JOURNALS,
    "log_doaj_directory_changes": LOG_DOAJ_DIRECTORY_CHANGES,
    "status_transitions_trailing_8h": STATUS_TRANSITIONS_TRAILING_8H,
    "queue_volatility": QUEUE_VOLATILITY,
    "refresh_priority_histogram": REFRESH_PRIORITY_HISTOGRAM,
    "overdue_refresh_fraction": OVERDUE_REFRESH_FRACTION,
    "pdf_validity_counts": PDF_VALIDITY_COUNTS,
    "queue_throughput": QUEUE_THROUGHPUT,
    "expire_queue_claims": EXPIRE_QUEUE_CLAIMS,
    "release_queue_claims": RELEASE_QUEUE_CLAIMS,
    "stale_claims_by_queue": STALE_CLAIMS_BY_QUEUE,
    "load_pmc_lookup": LOAD_PMC_LOOKUP,
    "pmc_published_dates": PMC_PUBLISHED_DATES,
    "load_pmc_published_versions": LOAD_PMC_PUBLISHED_VERSIONS,
    "green_scrape_rates": GREEN_SCRAPE_RATES,
    "green_scrape_rates_by_endpoint": GREEN_SCRAPE_RATES_BY_ENDPOINT,
    "green_scrape_breakdowns": GREEN_SCRAPE_BREAKDOWNS,
    "hybrid_scrape_breakdowns": HYBRID_SCRAPE_BREAKDOWNS,
    "publisher_status_by_window": PUBLISHER_STATUS_BY_WINDOW,
    "stream_green_scrape_rates": STREAM_GREEN_SCRAPE_RATES,
    "endpoint_scrape_health": ENDPOINT_SCRAPE_HEALTH,
    "proxy_request_rate": PROXY_REQUEST_RATE,
    "load_request_logs": LOAD_REQUEST_LOGS,
    "earliest_missing_log_day": EARLIEST_MISSING_LOG_DAY,
    "stream_request_log": STREAM_REQUEST_LOG,
    "sync_journal_requests_by_month": SYNC_JOURNAL_REQUESTS_BY_MONTH,
    "top_requested_dois_by_month": TOP_REQUESTED_DOIS_BY_MONTH,
    "approx_top_requested_dois": APPROX_TOP_REQUESTED_DOIS,
    "approx_distinct_dois_requested_by_month": APPROX_DISTINCT_DOIS_REQUESTED_BY_MONTH,
    "requests_by_oa_status_month": REQUESTS_BY_OA_STATUS_MONTH,
    "stream_request_counts_by_hour": STREAM_REQUEST_COUNTS_BY_HOUR,
    "works_as_of": WORKS_AS_OF,
    "version_field_changes": VERSION_FIELD_CHANGES,
    "became_oa_by_week": BECAME_OA_BY_WEEK,
    "weekly_change_stats": WEEKLY_CHANGE_STATS,
    "payload_quality_counts": PAYLOAD_QUALITY_COUNTS,
    "ingest_work_updates": INGEST_WORK_UPDATES,
    "live_table_gaps": LIVE_TABLE_GAPS,
    "oa_status_periods": OA_STATUS_PERIODS,
    "queue_upkeep_cycle": QUEUE_UPKEEP_CYCLE,
}
