-- The fact table with its month key, as stored in the monthly layout.
select coin_id, price, volume, market_cap, "timestamp", snapshot_date,
       cast(year(snapshot_date) * 100 + month(snapshot_date) as integer) as ym
from price_facts
