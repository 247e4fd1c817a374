-- The keywords of each exposure. Of the rules that match a category, the lowest priority applies.
SELECT * FROM (VALUES
    (1, 'Cocoa', 'chocolate|cacao|cocoa'),
    (2, 'Coffee', 'coffee|café'),
    (3, 'Sugar', 'sugar|sucre|confiture|bonbon|candy'),
    (4, 'Wheat', 'bread|pain|cereal|céréal|flour|farine|wheat|biscuit'),
    (5, 'Other', '')
) AS rules (priority, exposure, keywords)
