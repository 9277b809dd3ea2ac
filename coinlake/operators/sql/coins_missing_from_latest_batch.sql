-- Dimension coins absent from the latest ranked-market run.
with m as (select * from raw_quotes where feed = 'markets'),
latest as (select batch_id from m order by "timestamp" desc, batch_id desc limit 1),
ids as (select distinct id from m where batch_id in (select batch_id from latest) and id is not null),
seen as (select id, max("timestamp") as last_seen from raw_quotes where id is not null group by id)
select d.coin_id, d.symbol, s.last_seen
from coin_dim d left join seen s on s.id = d.coin_id
where d.coin_id not in (select id from ids)
