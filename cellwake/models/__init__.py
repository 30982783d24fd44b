"""Statistical and machine learning models built on points, stays and trips."""
