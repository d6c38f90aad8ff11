import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from fixtures import data_root, scratch_dir, small_dir, spark

__all__ = ["data_root", "scratch_dir", "small_dir", "spark"]
