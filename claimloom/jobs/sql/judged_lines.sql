-- The lines of the three feeds with their verdict and their feed's header.
WITH layouts (feed, header) AS (
    VALUES
        ('claims', 'claimid,claimreference,quoteid,insurancevertical,claimstatus,'
            || 'claimtypecategory,reporteddate,lossdate,policystartdate,policyenddate'),
        ('claim_logs', 'claimid,claimreference,transitiondate,transitiontype,'
            || 'currentstatuscategory,currentstatuslabel'),
        ('claim_payouts', 'claimreference,quoteid,transactiondate,paymentreference,'
            || 'payoutstatus,payoutamount')
)
SELECT
    *,
    width: len(string_split(header, ',')),
    verdict: CASE
        WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'accepted'
        ELSE 'quarantined'
    END
FROM extract_lines
JOIN layouts USING (feed)
