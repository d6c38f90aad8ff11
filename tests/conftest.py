from fixtures import data_root, odd_dir, scratch_dir, small_dir, spark

__all__ = ["data_root", "odd_dir", "scratch_dir", "small_dir", "spark"]
