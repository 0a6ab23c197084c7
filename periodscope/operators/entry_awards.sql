WITH {facts}
SELECT year, region, category, event, gold + silver + bronze AS awards FROM facts
