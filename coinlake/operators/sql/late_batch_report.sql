-- Runs whose logical day differs from the calendar date of their ingestion time.
select batch_id, "timestamp", cast(snapshot_date as date) as snapshot_date, min(feed) as feed,
       cast("timestamp" as date) as ingest_date,
       cast(date_diff('day', cast(snapshot_date as date), cast("timestamp" as date)) as integer) as lag_days,
       count(*) as rows
from raw_quotes
where cast(snapshot_date as date) <> cast("timestamp" as date)
group by batch_id, "timestamp", cast(snapshot_date as date)
