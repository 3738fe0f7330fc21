-- uses: panel_vintages
SELECT * EXCLUDE (vintage) FROM panel_vintages WHERE vintage = 'current'
