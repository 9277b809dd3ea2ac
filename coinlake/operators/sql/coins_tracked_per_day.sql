-- Number of coins loaded on each logical day.
select snapshot_date, count(distinct coin_id) as total_coins from price_facts group by snapshot_date
