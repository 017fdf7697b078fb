import sys

from quoteflow.cli import main

sys.exit(main())
