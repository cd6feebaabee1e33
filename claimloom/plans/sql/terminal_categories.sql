-- The status categories that end the workflow.
SELECT unnest(
    ['closed', 'declined', 'settled', 'withdrawn', 'invalid', 'duplicate complaint']
) AS category
