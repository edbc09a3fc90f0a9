SELECT order_id, due, paid, verdict FROM balances
