-- Lines per leniently parsed protocol.
SELECT protocol, count(*) AS count FROM {{lenient_fields}} GROUP BY protocol
