-- uses: panel_outcomes
SELECT * EXCLUDE (outcome) FROM panel_outcomes WHERE outcome = 'kept'
