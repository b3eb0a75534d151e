-- The feed's ownership and control categories, as the feed spells them: two have an en dash.
SELECT unnest([
    'OFAC Related - Majority Owned',
    'OFAC Related – Control',
    'OFAC - Regional Sanctions Related - Majority Owned',
    'OFAC - Regional Sanctions Related - Control',
    'EU Related - Majority Owned',
    'EU Related - Control',
    'EU - Regional Sanctions Related - Majority Owned',
    'EU - Regional Sanctions Related – Control'
]) AS label
