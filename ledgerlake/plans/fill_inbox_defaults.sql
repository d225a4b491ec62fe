-- Inbox rows with a missing dt replaced by received_at as YYYY-MM-DD HH:MM:SS.
SELECT received_at, coalesce(dt, strftime(received_at, '%Y-%m-%d %H:%M:%S')) AS dt,
       id_user, id_type_oper, move, amount_oper, dt IS NULL AS dt_defaulted
FROM operation_inbox
