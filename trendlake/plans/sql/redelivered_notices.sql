SELECT arg_min(notice_id, [epoch_us(received_at), notice_id]) AS first_notice_id, count(*) AS copies, list_sort(list(notice_id)) AS notice_ids
FROM upload_notices GROUP BY payload HAVING count(*) > 1
