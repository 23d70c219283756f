-- The newest version of every invoice line, typed.
SELECT * EXCLUDE (stored) FROM current_transactions
