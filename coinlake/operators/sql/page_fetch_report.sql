-- HTTP fetch summary of every extract run.
with rep as (
    select batch_id, count(*) filter (where n > 1) as repeated_pages
    from (select batch_id, page_no, count(*) as n from market_pages where http_status = 200 group by 1, 2)
    group by batch_id
)
select m.batch_id, min(run_date) as run_date, count(distinct page_no) as pages, count(*) as fetches,
       count(*) filter (where http_status <> 200) as failed_fetches,
       coalesce(max(r.repeated_pages), 0) as repeated_pages,
       min(requested_at) as first_requested_at, max(requested_at) as last_requested_at,
       count(*) filter (where body is null or body = '') as empty_bodies
from market_pages m left join rep r on m.batch_id = r.batch_id
group by m.batch_id
