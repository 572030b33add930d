"""Next resources and the weekly replay against their SQL statements, and by hand."""

from __future__ import annotations

import pytest

from learnrank import config
from learnrank.operators.candidates import Pools
from learnrank.plans import study_paths
from tests.helpers import rows_of_spark


def test_next_resources_by_hand(spark):
    # Made-up opens: learners 1 and 2 went from item 1 to item 2, learner 3 from item 1 to item 3.
    opens = spark.createDataFrame([(1, 1, 0), (1, 2, 5), (2, 1, 3), (2, 2, 4), (3, 1, 1), (3, 3, 9), (4, 1, 7)],
                                  "user_id long, item_id long, day int")
    pools = Pools(spark.createDataFrame([(u, "A_1") for u in (1, 2, 3, 4)], "user_id long, scope string"),
                  spark.createDataFrame([(i, "A_1") for i in (1, 2, 3)], "item_id long, scope string"))
    assert rows_of_spark(study_paths.next_resource_topk(opens, pools)) == [(4, 1, 2, 0.5), (4, 2, 3, 0.25)]
