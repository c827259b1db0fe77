SELECT * REPLACE (NULL::DOUBLE AS login_freq_90d) FROM ${member_features}
