-- Shelf call number: prefix, label, suffix; the first whitespace run collapsed; spaces trimmed.
SELECT id,
  trim(regexp_replace(coalesce(prefix, '') || ' ' || coalesce(label, '') || ' ' || coalesce(suffix, ''), '\s{2,}', ' ')) AS call_number
FROM volume
