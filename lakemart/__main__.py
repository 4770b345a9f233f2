import sys

from lakemart.cli import main

sys.exit(main())
