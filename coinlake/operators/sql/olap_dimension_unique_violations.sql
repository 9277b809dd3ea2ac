-- Coin ids the reloaded dimension of 2024-03-15 holds more than once.
with p as (
    select distinct id as coin_id, symbol from raw_quotes
    where cast(snapshot_date as date) = date '2024-03-15'
)
select coin_id as unique_field, count(*) as n_records
from p where coin_id is not null group by coin_id having count(*) > 1
