-- The columns of language_model_scores that follow from counts alone. '' is the end token.
WITH checksums AS (
    -- CRC-32 of the id as text, one bit at a time. 3988292384 is its reversed polynomial.
    SELECT
        *,
        digits: split(doc_id::VARCHAR, ''),
        bits: flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN digits]),
        crc: xor(4294967295, list_reduce(
            bits, lambda sum, bit: xor(sum >> 1, xor(sum & 1, bit) * 3988292384), 4294967295
        ))
    FROM documents
), tokens AS (
    SELECT
        doc_id,
        held_out: crc % 7 = 2,
        token: unnest(list_append(regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), ''))
    FROM checksums
), counts AS (
    SELECT token, seen: count(*) FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id, held_out,
    n_tokens: count(*),
    n_known: count(seen),
    train_tokens: (SELECT sum(seen)::BIGINT FROM counts),
    base_score: sum(log10((ifnull(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
