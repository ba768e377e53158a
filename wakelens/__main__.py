import sys

from wakelens.cli import main

sys.exit(main())
