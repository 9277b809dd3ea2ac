-- The daily snapshot job for 2024-03-15: the day's pages are ingested, standardized and loaded
-- on top of the stored facts; the result is the day's coin metrics over the loaded fact table.
with day_pages as (select * from market_pages where run_date = '2024-03-15'),
used as (
    select batch_id, page_no, page_id, requested_at, body from (
        select *, row_number() over (partition by batch_id, page_no order by page_id desc) as rn
        from day_pages where http_status = 200) where rn = 1
),
runs as (
    select batch_id, min(run_date) as run_date, count(distinct page_no) as pages,
           count(*) as fetches, max(page_no) as max_page
    from day_pages group by batch_id
),
parsed as (
    select batch_id, page_no, requested_at,
           case when json_valid(body) and json_type(body) = 'ARRAY'
                then cast(json(body) as json[]) end as elems
    from used
),
checked as (
    select *, elems is not null
              and coalesce(list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT')), true) as valid
    from parsed
),
elems as (
    select batch_id, page_no, unnest(elems) as e, generate_subscripts(elems, 1) - 1 as pos
    from checked where valid
),
run_used as (
    select batch_id, count(*) filter (where page_no >= 1) as used_pages,
           count(*) filter (where not valid) as invalid, min(requested_at) as first_request
    from checked group by batch_id
),
run_fields as (
    select batch_id,
           bool_or(json_exists(e, '$.id')) and bool_or(json_exists(e, '$.symbol'))
             and bool_or(json_exists(e, '$.current_price')) and bool_or(json_exists(e, '$.market_cap'))
             and bool_or(json_exists(e, '$.total_volume')) as all_fields,
           bool_or(coalesce(json_type(e, '$.current_price') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), false)
                or coalesce(json_type(e, '$.market_cap') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), false)
                or coalesce(json_type(e, '$.total_volume') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), false)) as any_bad
    from elems group by batch_id
),
verdicts as (
    select r.batch_id, r.run_date, r.pages, r.fetches, u.first_request,
           case when coalesce(u.used_pages, 0) < r.max_page then 'missing_page'
                when u.invalid > 0 then 'invalid_json'
                when not coalesce(f.all_fields, false) then 'missing_field'
                when coalesce(f.any_bad, false) then 'bad_type' end as reason
    from runs r left join run_used u on r.batch_id = u.batch_id
                left join run_fields f on r.batch_id = f.batch_id
),
offsets as (
    select c.batch_id, c.page_no,
           coalesce(sum(len(c.elems)) over (partition by c.batch_id order by c.page_no
                                            rows between unbounded preceding and 1 preceding), 0) as base
    from checked c join verdicts v on c.batch_id = v.batch_id and v.reason is null
),
raw as (
select e.batch_id, cast(o.base + e.pos as bigint) as ingest_seq, e.page_no,
       json_extract_string(e.e, '$.id') as id, json_extract_string(e.e, '$.symbol') as symbol,
       cast(json_extract_string(e.e, '$.current_price') as double) as current_price,
       cast(json_extract_string(e.e, '$.market_cap') as double) as market_cap,
       cast(json_extract_string(e.e, '$.total_volume') as double) as total_volume,
       date_trunc('second', v.first_request) as "timestamp", cast(v.run_date as date) as snapshot_date,
       cast(e.e as varchar) as record
from elems e
join verdicts v on e.batch_id = v.batch_id and v.reason is null
join offsets o on e.batch_id = o.batch_id and e.page_no = o.page_no
),
d as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", snapshot_date
    from raw where snapshot_date = date '2024-03-15'
),
firsts as (
    select * from (select *, row_number() over (partition by coin_id, "timestamp"
                                                order by batch_id, ingest_seq) as rn
                   from d where coin_id is not null and "timestamp" is not null)
    where rn = 1
),
ins as (
    select f.* from firsts f
    where not exists (select 1 from price_facts p where p.coin_id = f.coin_id and p."timestamp" = f."timestamp")
),
facts as (
    select coin_id, price, volume, market_cap, snapshot_date from price_facts
    union all
    select coin_id, price, volume, market_cap, snapshot_date from ins
),
clean as (
    select coin_id, snapshot_date,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap
    from facts where snapshot_date = date '2024-03-15'
)
select coin_id, snapshot_date, avg(price) as avg_price, max(price) as max_price, min(price) as min_price,
       avg(volume) as avg_volume, avg(market_cap) as avg_market_cap, count(*) as observations
from clean group by coin_id, snapshot_date
