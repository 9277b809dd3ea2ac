-- Delay of each extract run from its first page request to its records in the raw zone.
with fetched as (
    select batch_id, min(run_date) as run_date, min(requested_at) as first_requested_at from market_pages group by batch_id
),
records as (
    select batch_id, page_no, position, min(landed_at) as landed_at from quote_landings group by all
),
landed as (
    select batch_id, count(*) as landed_records, min(landed_at) as first_landed_at, max(landed_at) as last_landed_at
    from records group by batch_id
)
select batch_id, run_date, first_requested_at, coalesce(landed_records, 0) as landed_records, first_landed_at, last_landed_at,
       (epoch_us(first_landed_at) - epoch_us(first_requested_at)) / 1000000 as first_delay_seconds,
       (epoch_us(last_landed_at) - epoch_us(first_requested_at)) / 1000000 as last_delay_seconds
from fetched full join landed using (batch_id)
