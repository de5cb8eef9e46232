-- with: rat_manifest
SELECT * FROM rat_manifest WHERE status IN ('missing', 'empty')
