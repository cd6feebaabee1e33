-- uses: timed_steps
WITH marked AS (
    SELECT *, [category] IS DISTINCT FROM lag([category]) OVER steps AS starts_spell
    FROM timed_steps
    WINDOW steps AS (PARTITION BY claim_id ORDER BY step_sequence)
), numbered AS (
    SELECT *, (count(*) FILTER (starts_spell) OVER steps)::INTEGER AS spell_no
    FROM marked
    WINDOW steps AS (PARTITION BY claim_id ORDER BY step_sequence)
), spells AS (
    SELECT claim_id, spell_no, category, count(*) AS step_count, min(transition_ts) AS entered_ts
    FROM numbered
    GROUP BY ALL
)
SELECT
    *,
    lead(entered_ts) OVER (PARTITION BY claim_id ORDER BY spell_no) AS left_ts,
    (epoch_us(left_ts) - epoch_us(entered_ts)) / 86400e6 AS dwell_days
FROM spells
