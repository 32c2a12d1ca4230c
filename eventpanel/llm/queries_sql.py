"""DuckDB SQL reference implementations of the corpus reports, used by the tests."""

FILL_IN_MIDDLE_SQL = r"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           list_transform([1, 9, 17, 25], lambda k: ('0x' || substr(sha256('42:' || doc_id), k, 8))::BIGINT) AS h,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high
    FROM documents
), parts AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS gap,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(gap)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || gap
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || gap ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           range(1, 160, 5), lambda k: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, k, 5))::INT + 1]
       ), '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
