-- Fact rows with a null key or day column.
select case when coin_id is null then 'coin_id' when "timestamp" is null then 'timestamp'
            else 'snapshot_date' end as column_name,
       coin_id, price, volume, market_cap, "timestamp", snapshot_date
from price_facts where coin_id is null or "timestamp" is null or snapshot_date is null
