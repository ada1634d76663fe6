"""Segment rules used by several tests (the default nine-rule set)."""

RULES = [(1, "Champions", 4, 5, 4, 5, 4, 5), (2, "Loyal", 3, 5, 3, 5, 3, 5),
         (3, "New Customers", 4, 5, 1, 2, 1, 5), (4, "Potential Loyalists", 3, 5, 1, 5, 2, 5),
         (5, "Needs Attention", 2, 3, 2, 5, 2, 5), (6, "At Risk", 1, 2, 3, 5, 3, 5),
         (7, "Cant Lose Them", 1, 2, 4, 5, 4, 5), (8, "Lost", 1, 2, 1, 2, 1, 5),
         (9, "Other", 1, 5, 1, 5, 1, 5)]
RULE_SCHEMA = ("rule_order long, segment string, r_min int, r_max int, f_min int, f_max int, "
               "m_min int, m_max int")
