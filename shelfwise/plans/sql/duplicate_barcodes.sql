-- Barcodes shared by two or more copies, ignoring padding and case.
SELECT upper(regexp_replace(barcode, '^\s+|\s+$', '', 'g')) AS barcode_key, count(*) AS copies, list(id ORDER BY id) AS copy_ids
FROM asset_copy GROUP BY 1 HAVING count(*) >= 2
