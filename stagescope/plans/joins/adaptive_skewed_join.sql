-- uses: baseline_skewed_join
from baseline_skewed_join
