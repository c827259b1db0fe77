WITH unfilled AS ${unfilled_tonight}
SELECT * FROM ${filled_features}
