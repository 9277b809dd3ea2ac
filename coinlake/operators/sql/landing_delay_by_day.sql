-- Landing delay per calendar date of ingestion.
with r as (
    select batch_id, landed_at, cast("timestamp" as date) as ingest_date,
           epoch_us(landed_at) - epoch_us("timestamp") as delay_us
    from raw_quotes
),
per_day as (
    select ingest_date, count(*) as rows,
           count(*) filter (where delay_us > 3600000000) as late_rows,
           cast(floor(max(delay_us) / 1000000.0) as bigint) as max_delay_seconds
    from r group by ingest_date
),
relanded as (
    select ingest_date, count(*) filter (where n > 1) as relanded_runs
    from (select ingest_date, batch_id, count(distinct landed_at) as n from r group by 1, 2)
    group by ingest_date
)
select p.ingest_date, p.rows, p.late_rows, p.max_delay_seconds,
       coalesce(x.relanded_runs, 0) as relanded_runs
from per_day p left join relanded x on p.ingest_date = x.ingest_date
