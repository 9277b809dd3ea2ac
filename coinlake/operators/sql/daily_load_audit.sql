-- Per logical day: raw rows, rows breaking a not-null rule, whether the day can load, distinct
-- captured keys, stored facts of the day and captured keys stored on no day.
with processed as (
    select id as coin_id, symbol, "timestamp", cast(snapshot_date as date) as snapshot_date
    from raw_quotes
),
raw as (
    select snapshot_date, count(*) as raw_rows,
           count(*) filter (where coin_id is null or symbol is null or "timestamp" is null) as null_key_rows
    from processed group by snapshot_date
),
keys as (
    select distinct snapshot_date, coin_id, "timestamp" from processed
    where coin_id is not null and "timestamp" is not null
),
key_counts as (
    select k.snapshot_date, count(*) as capture_keys,
           count(*) filter (where not exists (select 1 from price_facts p
                                              where p.coin_id = k.coin_id and p."timestamp" = k."timestamp")) as missing_keys
    from keys k group by k.snapshot_date
),
stored as (select snapshot_date, count(*) as stored_facts from price_facts group by snapshot_date),
days as (
    select coalesce(r.snapshot_date, s.snapshot_date) as snapshot_date, r.raw_rows, r.null_key_rows,
           k.capture_keys, s.stored_facts, k.missing_keys
    from raw r left join key_counts k on r.snapshot_date = k.snapshot_date
    full outer join stored s on r.snapshot_date = s.snapshot_date
)
select snapshot_date, coalesce(raw_rows, 0) as raw_rows, coalesce(null_key_rows, 0) as null_key_rows,
       coalesce(raw_rows, 0) > 0 and coalesce(null_key_rows, 0) = 0 as loadable,
       coalesce(capture_keys, 0) as capture_keys, coalesce(stored_facts, 0) as stored_facts,
       coalesce(missing_keys, 0) as missing_keys
from days
